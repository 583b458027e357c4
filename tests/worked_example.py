"""Nine film rows covering every staging rule, with the expected mart computed by hand."""

from tests.helpers import film

MOVIES = [
    film(1, 2020, 100),
    film(2, 2020, None),
    film(3, 2020, 80),
    film(4, 2020, None),
    film(5, 2021, 90),
    film(5, None, 95),
    film(6, None, 70),
    film(7, 2024, 120),
    film(8, 2025, 60),
]
THEMES = [
    (1, "grief"),
    (1, "grief"),
    (1, "feuds"),
    (2, "grief"),
    (4, "Grief"),
    (5, "pranks"),
    (6, "pranks"),
]
THEMES += [(7, "grief"), (7, "pranks"), (8, "pranks"), (99, "grief")]
THEME_GROUPS = [("grief", "Drama"), ("feuds", "Drama"), ("pranks", "Comedy")]
YEAR_THEME_MART = [
    (2020, "Drama", 2, 100, 1),
    (2020, None, 1, 80, 1),
    (2020, "Other", 1, None, 0),
    (2024, "Drama", 1, 120, 1),
]
