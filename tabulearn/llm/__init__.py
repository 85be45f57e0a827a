"""Text corpus preparation for language model training, from raw pages to packed sequences."""

from tabulearn.runtime import register_module_by_value

register_module_by_value(__name__)
