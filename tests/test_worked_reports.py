"""Check reports against hand-computed results on small inputs: ties, nulls, empty strings, NaN and thresholds."""

import math
from datetime import date
from itertools import product

from reelmart.analytics import jobs as analytics
from reelmart.changes import jobs as changes
from reelmart.quality import jobs as quality
from tests.helpers import assert_same_rows, edit, film

GROUPS = [("grief", "Drama"), ("loss", "Drama"), ("farce", "Comedy")]


def make_release(
    film_id, release_date, release_type="Theatrical", country="Estra", rating=""
):
    return (
        film_id,
        country,
        release_date and date.fromisoformat(release_date),
        release_type,
        rating,
    )


def test_film_profile(spark, catalogue):
    data = catalogue(
        movies=[
            film(1, name="One"),
            film(2, name=None),
            film(3),
            film(3),
            film(None, name="No id"),
        ],
        genres=[
            (1, "drama"),
            (1, "Western"),
            (1, "Western"),
            (1, ""),
            (1, None),
            (3, "Lost"),
            (None, "Lost"),
        ],
        crew=[(1, "Director", "Zoé"), (1, "director", "Not"), (1, "Director", "")],
        languages=[
            (1, "Primary", "Norse"),
            (1, "Primary", "Estran"),
            (1, "Primary", ""),
            (2, "Intertitles", "Abc"),
        ],
        actors=[(1, "Ann"), (1, "Ann"), (1, "ann"), (1, "")],
        themes=[(2, "grief")],
        releases=[
            make_release(1, "2001-05-01"),
            make_release(1, "1999-12-31"),
            make_release(2, None),
        ],
    )
    expected = [
        (
            1,
            "One",
            2000,
            ["Western", "drama"],
            [],
            [],
            ["Zoé"],
            "Estran",
            2,
            0,
            date(1999, 12, 31),
        ),
        (2, None, 2000, [], [], [], [], None, 0, 1, None),
        (None, "No id", 2000, [], [], [], [], None, 0, 0, None),
    ]
    assert_same_rows(analytics.film_profile(spark, data), expected)


def test_association_rule_thresholds_are_inclusive(spark, catalogue):
    film_ids_by_theme = {
        "a": range(12),
        "b": range(3),
        "c": [3, 4],
        "": range(13),
        None: range(13),
    }
    themes = [
        (film_id, theme)
        for theme, film_ids in film_ids_by_theme.items()
        for film_id in film_ids
    ]
    data = catalogue(movies=map(film, range(13)), themes=themes * 2)
    expected = [(["a"], "b", 3, 0.25, 1.0), (["b"], "a", 3, 1.0, 1.0)]
    assert_same_rows(analytics.theme_association_rules(spark, data), expected)


def test_change_report(spark, catalogue):
    data = catalogue(
        movies=[
            film(1, rating=math.nan),
            film(2, name=""),
            film(3),
            film(3),
            film(4),
            film(5),
            film(7),
        ],
        movie_updates=[
            edit(1, 1, "2024-03-01", rating=math.nan),
            edit(2, 2, "2024-03-01", name=None, minute=90),
            edit(3, 3, "2024-03-01"),
            edit(4, 4, "2024-03-01", year=None),
            edit(6, 5, "2024-03-01", deleted=True),
            edit(5, 5, "2024-03-01", name="Overruled"),
            edit(7, 6, "2024-03-01", deleted=True),
        ],
    )
    expected = [
        (2, "changed", "name,minute"),
        (3, "added", None),
        (4, "removed", None),
        (5, "removed", None),
    ]
    assert_same_rows(changes.catalogue_change_report(spark, data), expected)


def test_age_rating_forward_fills_the_daily_maximum(spark, catalogue):
    ratings = [
        ("2020-01-01", None),
        ("2020-02-01", "12"),
        ("2020-02-01", "6"),
        ("2020-03-01", ""),
        (None, "18"),
    ]
    other_releases = [
        make_release(film_id, "2020-04-01", country=country)
        for film_id, country in [(1, "Nord"), (1, ""), (None, "Estra")]
    ]
    data = catalogue(
        releases=[
            *(
                make_release(1, release_date, rating=rating)
                for release_date, rating in ratings
            ),
            *other_releases,
        ]
    )
    expected = [
        (1, "Estra", date(2020, 1, 1), None, None),
        (1, "Estra", date(2020, 2, 1), "6", date(2020, 2, 1)),
        (1, "Estra", date(2020, 3, 1), "6", date(2020, 2, 1)),
        (1, "Nord", date(2020, 4, 1), None, None),
    ]
    assert_same_rows(analytics.age_rating_as_of(spark, data), expected)


def test_release_calendar_fills_missing_months_and_counts_distinct_releases(
    spark, catalogue
):
    december = [
        make_release(1, "2019-12-31"),
        make_release(1, "2019-12-31", rating="12"),
        make_release(None, "2019-12-01", "Disc"),
    ]
    february = [
        make_release(1, "2020-02-29", release_type)
        for release_type in (None, "disc", "Digital")
    ]
    expected = [
        (date(2019, 12, 1), 1, 0, 0, 0, 0, 1, 0),
        (date(2020, 1, 1), 0, 0, 0, 0, 0, 0, 0),
        (date(2020, 2, 1), 0, 0, 0, 0, 1, 0, 2),
    ]
    data = catalogue(releases=[*december, *february, make_release(2, None)])
    assert_same_rows(analytics.release_calendar(spark, data), expected)


def test_foreign_key_report_assigns_each_child_row_to_one_category(spark, catalogue):
    data = catalogue(
        movies=[film(1), film(2), film(2), film(3, None), film(None)],
        genres=[(film_id, "Drama") for film_id in (1, 1, 2, 3, 3, 3, 4, None)],
    )
    report_df = quality.foreign_key_report(spark, data).filter(
        "table_name IN ('genres', 'crew')"
    )
    assert_same_rows(
        report_df, [("genres", 8, 1, 1, 1, 3, 2), ("crew", 0, 0, 0, 0, 0, 0)]
    )


def test_column_profile_treats_empty_strings_and_nan_as_non_null(spark, catalogue):
    movies = [
        film(1, name="", rating=math.nan),
        film(1, name="", rating=math.nan),
        film(None, name=None, rating=3.0),
    ]
    profile_df = quality.column_profile(
        spark, catalogue(movies=[*movies, film(2, name=" ")])
    )
    movies_profile_df = profile_df.filter(
        "table_name = 'movies' AND column_name IN ('id', 'name', 'minute', 'rating')"
    )
    expected = [
        ("id", 4, 1, 0, 2, 2),
        ("name", 4, 1, 2, 2, 2),
        ("minute", 4, 4, 0, 0, 0),
        ("rating", 4, 1, 0, 2, 2),
    ]
    assert_same_rows(movies_profile_df.drop("table_name"), expected)


def test_film_weight_is_split_equally_across_theme_groups(spark, catalogue):
    data = catalogue(
        movies=[
            film(1, 2024, 90),
            film(2, 2024, 120),
            film(3, 2024),
            film(4, 2025, 80),
        ],
        themes=[(1, "grief"), (1, "loss"), (1, None), (2, "grief"), (4, "farce")],
        theme_groups=GROUPS,
    )
    expected = [
        (2024, "Drama", 2, 1.5, 110.0),
        (2024, "Other", 1, 0.5, 90.0),
        (2024, None, 1, 1.0, None),
    ]
    assert_same_rows(analytics.weighted_year_theme(spark, data), expected)


def test_canonical_label_is_most_frequent_with_lexicographic_tiebreak(spark, catalogue):
    genres = ["drama", "drama", "DRAMA", " Drama ", "", " ", None]
    data = catalogue(
        genres=enumerate(genres),
        studios=enumerate(["Caf\u00e9", "Cafe\u0301", "Drama"]),
    )
    expected = [
        ("genres", "genre", "DRAMA", "drama", 1, 2),
        ("genres", "genre", " Drama ", "drama", 1, 2),
        ("studios", "studio", "Caf\u00e9", "Cafe\u0301", 1, 1),
    ]
    assert_same_rows(quality.label_spelling_variants(spark, data), expected)


def test_missing_year_is_suggested_only_for_otherwise_valid_films(spark, catalogue):
    data = catalogue(
        movies=[film(1, None), film(2, None), film(2), film(3), film(4, None)],
        releases=[
            make_release(1, "1999-12-31"),
            *(make_release(film_id, "2003-01-01") for film_id in (1, 2, 3)),
            make_release(4, None),
        ],
    )
    assert_same_rows(
        quality.suggest_release_years(spark, data),
        [(1, "A film", 1999, date(1999, 12, 31), 2)],
    )


def test_theme_rollup_averages_over_films_not_group_means(spark, catalogue):
    data = catalogue(
        movies=[
            film(1, 1999, 60),
            film(2, 2000, 90),
            film(3, 2009, 150),
            film(4, 2009),
        ],
        themes=[(1, "grief"), (2, "grief"), (3, "grief")],
        theme_groups=GROUPS,
    )
    expected = [
        ("decade_theme", 1990, "Drama", 1, 60.0),
        ("decade_theme", 2000, "Drama", 2, 120.0),
        ("decade_theme", 2000, None, 1, None),
        ("decade", 1990, None, 1, 60.0),
        ("decade", 2000, None, 3, 120.0),
        ("theme", None, "Drama", 3, 100.0),
        ("theme", None, None, 1, None),
        ("total", None, None, 4, 100.0),
    ]
    assert_same_rows(analytics.theme_rollup(spark, data), expected)


def test_yearly_trend_window_spans_calendar_years_not_rows(spark, catalogue):
    data = catalogue(
        movies=[
            film(1, 2000, 60),
            film(2, 2000),
            film(3, 2004, 120),
            film(4, 2005),
            film(5, 2030),
        ]
    )
    expected = [
        (2000, 2, 2, 2, 60.0),
        (2004, 1, 1, 3, 90.0),
        (2005, 1, 0, 4, 120.0),
        (2030, 1, 1, 5, None),
    ]
    assert_same_rows(analytics.yearly_trend(spark, data), expected)


def test_tied_themes_share_a_rank(spark, catalogue):
    data = catalogue(
        movies=[
            film(1, 2000),
            film(2, 2001),
            film(3, 2001),
            film(4, 2001),
            film(5, 2003),
        ],
        themes=[(1, "grief"), (2, "loss"), (3, "farce"), (5, "farce")],
        theme_groups=GROUPS,
    )
    expected = [
        (2000, "Drama", 1, 1.0, 1, None),
        (2001, "Drama", 1, 0.5, 1, 1.0),
        (2001, "Comedy", 1, 0.5, 1, None),
        (2003, "Comedy", 1, 1.0, 1, None),
    ]
    assert_same_rows(analytics.theme_share_by_year(spark, data), expected)


def test_studio_best_film_ignores_nan_ratings(spark, catalogue):
    data = catalogue(
        movies=[
            film(1, 1990, 80, math.nan),
            film(2, 2000, 91, 4.0),
            film(3, 2010, None, 4.0),
            film(4),
        ],
        studios=[(1, "Big"), (2, "Big"), (2, "Big"), (3, "Big"), (4, "big"), (4, "")],
    )
    expected = [
        ("Big", 3, 1990, 2010, 85.5, 4.0, 2),
        ("big", 1, 2000, 2000, None, None, None),
    ]
    assert_same_rows(analytics.studio_scorecard(spark, data), expected)


def test_completeness_treats_whitespace_as_present_and_empty_string_as_missing(
    spark, catalogue
):
    data = catalogue(
        movies=[film(1, minute=0, description=" "), film(2)],
        actors=[(1, "Ann"), (1, "Bob"), (2, "")],
        crew=[(1, "Director", "Cy"), (2, "Editor", "Di")],
        themes=[(1, "grief"), (2, None)],
        releases=[make_release(1, "2000-01-01"), make_release(2, None)],
    )
    assert_same_rows(
        analytics.completeness_by_year(spark, data), [(2000, 2, 1, 1, 1, 1, 1, 1, 1)]
    )


def test_first_release_tiebreak_sorts_nulls_last(spark, catalogue):
    tied_releases = [
        make_release(1, "1999-01-01", *type_and_country)
        for type_and_country in [("Disc", None), (None, "Nord"), ("Limited", "Nord")]
    ]
    data = catalogue(
        movies=[film(1), film(2)],
        releases=[*tied_releases, make_release(1, "2000-01-01"), make_release(2, None)],
    )
    expected = [
        (1, 2000, date(1999, 1, 1), "Nord", "Limited", -1),
        (2, 2000, None, None, None, None),
    ]
    assert_same_rows(analytics.first_release_per_film(spark, data), expected)


def test_coproduction_is_counted_once_per_subtotal(spark, catalogue):
    data = catalogue(
        movies=[film(1), film(2), film(3)],
        countries=[
            (1, "Estra"),
            (1, "Estra"),
            (1, "Nord"),
            (1, ""),
            (2, "Estra"),
            (3, "Nord"),
        ],
        languages=[
            (1, "Primary", "Norse"),
            (1, "Intertitles", "Norse"),
            (2, "Primary", "Norse"),
            (3, "Primary", ""),
        ],
    )
    assert_same_rows(
        analytics.country_coproductions(spark, data), [("Estra", "Nord", 1, 1 / 3)]
    )
    counts_by_country = {"Estra": 2, "Nord": 1, None: 2}
    expected_cube = [
        (*cell, counts_by_country[cell[0]])
        for cell in product(counts_by_country, ["Norse", None], [2000, None])
    ]
    assert_same_rows(analytics.country_language_cube(spark, data), expected_cube)


def test_partnership_requires_three_shared_films(spark, catalogue):
    data = catalogue(
        movies=[
            film(1, rating=2.0),
            film(2, rating=math.nan),
            film(3, rating=5.0),
            film(4),
        ],
        crew=[(film_id, "Director", "Di") for film_id in (1, 2, 3, 3, 4)],
        actors=[*product([1, 2, 3], ["Ann", "Di"]), *product([1, 2, 2], ["Bob"])],
    )
    assert_same_rows(
        analytics.director_actor_partnerships(spark, data),
        [("Di", "Ann", 3, 0.75, 3.5)],
    )


def test_duplicate_key_reports_distinguish_null_from_empty_string(spark, catalogue):
    data = catalogue(
        movies=[
            film(1),
            film(1),
            film(2, name=""),
            film(2, name=None),
            film(2, None),
            film(None),
            film(None),
        ],
        releases=[
            (None, None, None, *type_and_rating)
            for type_and_rating in [*product([None], ["6", "12", "", None]), ("", "")]
        ],
    )
    assert_same_rows(quality.reused_film_ids(spark, data), [(1, 2, 1, 2), (2, 3, 3, 2)])
    assert_same_rows(
        quality.repeated_release_keys(spark, data), [(None, None, None, None, 4, 2)]
    )


def test_unmapped_themes_suggests_group_for_spelling_variants(spark, catalogue):
    data = catalogue(
        themes=[(1, "grief"), (1, " GRIEF"), (1, " GRIEF"), (None, ""), (2, None)],
        theme_groups=GROUPS,
    )
    expected = [(" GRIEF", 2, 1, "Drama"), ("", 1, 0, None), (None, 1, 1, None)]
    assert_same_rows(quality.unmapped_themes(spark, data), expected)


def test_merges_transitive_duplicates_and_coalesces_missing_values(
    spark, large, catalogue
):
    data = catalogue(
        movies=[
            film(5, name="The  Lake ", rating=math.nan),
            film(6, name="the lake", minute=90, description="Second"),
            film(7, name="THE LAKE", minute=95, rating=3.0, description="Third"),
            film(8, name="The Lake"),
            film(9, 2001, name="The Lake"),
            *[film(film_id, name=" ") for film_id in (10, 11, None)],
        ],
        actors=[
            (film_id, name)
            for name, film_ids in {
                "Ann": [5, 6, 9],
                "Bob": [6, 7],
                "": [7, 8],
                "ann": [8],
                "Cy": [10, 11],
            }.items()
            for film_id in film_ids
        ],
        genres=[(5, None), (7, None), (99, "Lost"), (None, "Lost")],
    )
    expected = [
        (5, [5, 6, 7], "The  Lake ", 2000, None, "Second", 90, 3.0, 4),
        (8, [8], "The Lake", 2000, None, None, None, None, 2),
        (9, [9], "The Lake", 2001, None, None, None, None, 1),
        *[
            (film_id, [film_id], " ", 2000, None, None, None, None, 1)
            for film_id in (10, 11)
        ],
    ]
    assert_same_rows(quality.merge_duplicate_films(spark, data), expected)
    assert_same_rows(spark.table("merged.genres"), [(5, None)])
    assert_same_rows(
        spark.table("merged.film_ids").filter("id != surviving_id"), [(6, 5), (7, 5)]
    )
