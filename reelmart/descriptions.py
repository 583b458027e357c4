"""Descriptions of warehouse tables and columns, added to the catalog whenever a table is registered."""

from typing import NamedTuple


class Description(NamedTuple):
    text: str
    columns: dict[str, str]


def _make_description(text: str, /, **columns: str) -> Description:
    return Description(text, columns)


_FILM_ID_DESCRIPTION = (
    "The film, by its id in raw.movies. It may be null or match no film."
)
_FILM_ATTRIBUTE_DESCRIPTIONS = {
    "name": "The film's title, as delivered.",
    "date": "The year in which the film came out. A year, not a day.",
    "tagline": "The slogan that advertised the film; mostly empty.",
    "description": "A summary of the plot.",
    "minute": "The running time in minutes; null if unknown.",
    "rating": "The viewers' mean score, from 0.5 to 5; null if the film is unrated.",
}
_THEME_DESCRIPTION = (
    "A theme in the source's own words, before it is mapped to a group."
)
_YEAR_DESCRIPTION = "The release year that the row sums up."

DESCRIPTIONS = {
    "raw.actors": _make_description(
        "Who plays in which film, one row per credit.",
        id=_FILM_ID_DESCRIPTION,
        name="The performer's name.",
    ),
    "raw.countries": _make_description(
        "Where films were produced. A co-production has several rows.",
        id=_FILM_ID_DESCRIPTION,
        country="A producing country.",
    ),
    "raw.crew": _make_description(
        "Who worked behind the camera, one row per credit.",
        id=_FILM_ID_DESCRIPTION,
        role="The job on this film, such as Director.",
        name="The crew member's name. People have no id, so namesakes look alike.",
    ),
    "raw.genres": _make_description(
        "The genres under which films are filed.",
        id=_FILM_ID_DESCRIPTION,
        genre="One of the film's genres.",
    ),
    "raw.languages": _make_description(
        "The languages in films, one row for each use of one.",
        id=_FILM_ID_DESCRIPTION,
        type="How the language is used: as the primary one, in some conversation or in intertitles.",
        language="The language's name.",
    ),
    "raw.movies": _make_description(
        "The films exactly as delivered, with repeated rows and reused ids.",
        id="The source's number for the film. It is meant to be unique, but is not.",
        **_FILM_ATTRIBUTE_DESCRIPTIONS,
    ),
    "raw.releases": _make_description(
        "When, where and how films reached the public, one row per release.",
        id=_FILM_ID_DESCRIPTION,
        country="The country of this release.",
        date="The calendar day of this release.",
        type="The kind of release, such as Theatrical, Festival or Digital.",
        rating="The age certificate given for this release. Text, not a score.",
    ),
    "raw.studios": _make_description(
        "The companies behind films.",
        id=_FILM_ID_DESCRIPTION,
        studio="A company that produced the film.",
    ),
    "raw.themes": _make_description(
        "What films are about, as delivered. Rows may repeat.",
        id=_FILM_ID_DESCRIPTION,
        theme=_THEME_DESCRIPTION,
    ),
    "staged.theme_groups": _make_description(
        "The hand-kept lookup that sorts themes into a few broad groups.",
        theme="A theme, matched by its exact text. Each is listed once.",
        theme_group="The group that the theme belongs to.",
    ),
    "staged.stg_movies": _make_description(
        "The clean films: those with a release year whose id no other row of raw.movies has.",
        id="The film's id, which is unique here.",
        **_FILM_ATTRIBUTE_DESCRIPTIONS,
    ),
    "staged.stg_themes": _make_description(
        "Each film's themes, each of them once.",
        id=_FILM_ID_DESCRIPTION,
        theme=_THEME_DESCRIPTION,
    ),
    "staged.stg_theme_singles": _make_description(
        "One theme group per film, picked at random with a fixed seed, so that no film is counted twice.",
        id="A film that has at least one theme. Unique here.",
        theme="The picked theme group, not a theme. Other stands for themes that the lookup lacks.",
    ),
    "main.movies_by_year": _make_description(
        "How many clean films came out each year, future years included, and how long they are.",
        date=_YEAR_DESCRIPTION,
        cnt_movies="The number of clean films of the year.",
        avg_length_min="The mean running time in minutes of those whose length is known.",
    ),
    "main.movies_by_year_theme": _make_description(
        "Clean films by release year and picked theme group, up to the last reported year.",
        date=_YEAR_DESCRIPTION,
        theme="The picked theme group; null for films without any theme.",
        cnt_movies="The number of clean films of the year and group.",
        total_length_min="Their summed running time in minutes; null if none is known.",
        cnt_movies_w_length="How many of them have a known length. Divide the total by this for a mean.",
    ),
}
