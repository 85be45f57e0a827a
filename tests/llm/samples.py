"""Sample texts for the tests. All data, including the noise, is synthetic."""

import base64
import random
import re

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
_SYLLABLES = "ka lo mi ren tor va sel un dra pe os bri ta ne gul fi".split()
_VOCABULARY = [
    "".join(random.Random(seed).choices(_SYLLABLES, k=1 + seed % 3))
    for seed in range(3000)
]
_WEIGHTS = [1 / (rank + 3) for rank in range(len(_VOCABULARY))]


def generate_prose(seed: int, num_words: int = 120) -> str:
    """Generate sentences and paragraphs of synthetic words with Zipf-like frequencies."""
    rng = random.Random(seed)
    separators = rng.choices([" ", ", ", ". ", ".\n"], [80, 8, 9, 3], k=num_words)
    words = rng.choices(_VOCABULARY, _WEIGHTS, k=num_words)
    return "".join(map("".join, zip(words, separators, strict=True))).strip()


def generate_base64_noise(seed: int, num_bytes: int) -> str:
    """Generate random bytes encoded as line-wrapped (MIME) base64."""
    return base64.encodebytes(random.Random(seed).randbytes(num_bytes)).decode()


def split_words(text: str | None, lower: bool = False) -> list[str]:
    text = text or ""
    if lower:
        text = re.sub("[A-Z]", lambda match: match[0].lower(), text)
    return re.findall(r"[^\x20\x09-\x0D]+", text)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One TWO three",
    "one two three",
    "a a a a a a a a a a a a",
    "ÄÖÜ İstanbul\u00a0ǅ \x1c\x85 漢字かな 🙂🙂 e\u0301 \x00 end",
    "it's  they're\n\n\n  we'll\t\t'd 12345 x1 ...?! <|endoftext|> ",
    "line one\nline one\n \n \nline one \n#*$%&|<>\r\nline one",
    "z" * 30_000,
    generate_prose(1, 20_000),
]
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (3, "one"),
    (None, "no id here"),
    (None, None),
    (-7, generate_prose(2)),
]
