"""Nearest-neighbour search and classification for low-dimensional numeric data.

* ``cell_map`` splits the feature space into partitions with roughly equal row counts.
* ``cells`` partitions a DataFrame into regions, then cells, and assigns the cells to tasks.
* ``search`` implements exact and approximate nearest-neighbour joins over those cells.
* ``votes`` computes predictions and accuracy from the neighbours.
* ``tasks`` and ``kdtree`` contain the NumPy routines that run within a single task.
"""
