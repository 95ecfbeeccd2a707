"""Test that candidate scoring and fuzzy matching run only where they can change the result. All people are fictional."""

from unittest.mock import patch

from sparkrefine.plans import disambiguation
from tests.support.frames import assert_rows

PROFILE_SCHEMA = (
    "id string, name string, locations array<string>, practices array<string>"
)
ARTICLE_SCHEMA = "scrape_id bigint, lawyer_names array<string>, lawyer_link array<string>, capabilities array<string>, text string"


def test_resolved_names_skip_expensive_joins_and_articles_with_many_links_still_resolve(
    spark,
):
    extra_ids = [f"{first}{second}" for first in "bcdfghjklm" for second in "aeiou"]
    profiles = [
        ("ana-1", "Ana Vorn", [], ["Tax"]),
        ("ana-2", "Ana Vorn", [], ["Energy"]),
    ]
    profiles += [
        (profile_id, f"Tev Holm{profile_id}", [], []) for profile_id in extra_ids
    ]
    articles = [
        (1, ["Ana Vorn", "Oskholm Shipping"], ["ana-1"], ["Energy"], None),
        (2, ["Ana Vorn"], ["ana-1", "ana-2"], ["Energy"], None),
        (3, ["Anna Vorn"], ["ana-1"], [], None),
        (4, ["Ana Vorne", "Frevgard Mutual"], ["ana-2", *extra_ids], [], None),
    ]
    input_dfs = spark.createDataFrame(articles, ARTICLE_SCHEMA), spark.createDataFrame(
        profiles, PROFILE_SCHEMA
    )
    empty_teams_df = spark.createDataFrame([], "profile_id string, team_id string")
    with (
        patch.object(
            disambiguation, "shared_values", wraps=disambiguation.shared_values
        ) as shared_values_spy,
        patch.object(
            disambiguation, "near_matches", wraps=disambiguation.near_matches
        ) as near_matches_spy,
    ):
        result_df = disambiguation.disambiguate_mentions(
            *input_dfs, team_of=empty_teams_df
        )

    assert_rows(
        result_df.select("scrape_id", "mention", "profile_id", "basis"),
        [
            (1, "Ana Vorn", "ana-1", "link"),
            (1, "Oskholm Shipping", None, "unknown"),
            (2, "Ana Vorn", "ana-2", "link"),
            (3, "Anna Vorn", "ana-1", "spelling"),
            (4, "Ana Vorne", "ana-2", "spelling"),
            (4, "Frevgard Mutual", None, "unknown"),
        ],
    )
    assert_rows(shared_values_spy.call_args.args[0], [(2, "ana vorn")])
    assert_rows(
        near_matches_spy.call_args.args[0],
        zip(["anna vorn", "ana vorne", "frevgard mutual"]),
    )
