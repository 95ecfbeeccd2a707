"""Test disambiguation of people who share a name. All people are fictional."""

import pytest

from sparkrefine.plans.disambiguation import disambiguate_mentions
from sparkrefine.queries import inputs
from sparkrefine.queries.lawyers import mention_disambiguation
from tests.support import plain_results, plain_text

PROFILES = [
    ("ana-1", "Ana Vorn", ["Oskholm"], ["Tax", "Banking"]),
    ("ana-2", "Ána B. Vorn", ["Frevgard"], ["Energy", "Banking"]),
    ("bo", "Bo Kel", ["Oskholm"], []),
    ("cy", "Cy Dorn–Holm", ["OSKHOLM!"], None),
    ("di", None, None, None),
    ("zoe", "Zoe Tane", [], []),
    ("ivan", "Иван Петров", [], []),
    ("li", "李明", [], []),
]
ARTICLE_SCHEMA = "scrape_id bigint, lawyer_names array<string>, lawyer_link array<string>, capabilities array<string>, text string"
ARTICLES = [
    (1, ["Ana Vorn", "Bo Kel"], ["ana-2", "bo"], ["Tax"], None),
    (2, [], ["ana-2", "bo"], [], "The team thanked AB Vorn."),
    (3, ["Ana Vorn", "Eve Tane"], ["bo"], ["Tax"], None),
    (4, ["Ana Vorn", "Eve Tane"], ["cy"], ["Energy"], None),
    (5, ["ana  vorn", None, "", "Desk 4 & Press", "Cher"], [], ["Energy"], None),
    (6, ["Ana Vorn"], ["di"], ["Banking"], None),
    (7, ["Ana Vorn"], [], ["Tax", "Energy"], None),
    (8, ["Eve Tane"], ["ana-2"], [], None),
    (
        9,
        ["Anna Vron", "Anna Vorn", "Bo Kell"],
        ["ana-1"],
        [],
        "The team thanked CD Dorn–Holm.",
    ),
    (10, ["Ana Vorn"], ["bo", *(f"other-{i}" for i in range(200))], ["Tax"], None),
    (
        11,
        ["ИВАН ПЕТРОВ", "李明", "Анна Орлова"],
        [],
        [],
        "The team was led by partner Zoe Tane.",
    ),
]


@pytest.fixture(scope="module")
def decided(spark):
    articles_df = spark.createDataFrame(ARTICLES, ARTICLE_SCHEMA)
    array_fields = "locations array<string>, practices array<string>"
    profiles_df = spark.createDataFrame(
        PROFILES, f"id string, name string, {array_fields}"
    )
    return {
        row[:2]: row
        for row in disambiguate_mentions(articles_df, profiles_df).collect()
    }


@pytest.mark.parametrize(
    ("mention", "profile_id", "basis"),
    [
        ((1, "Bo Kel"), "bo", "name"),
        ((1, "Ana Vorn"), "ana-2", "link"),
        ((2, "AB Vorn"), "ana-2", "link"),
        ((3, "Ana Vorn"), "ana-2", "colleagues"),
        ((4, "Ana Vorn"), "ana-1", "office"),
        ((5, "ana vorn"), "ana-2", "practice"),
        ((6, "Ana Vorn"), None, "ambiguous"),
        ((7, "Ana Vorn"), None, "ambiguous"),
        ((8, "Eve Tane"), None, "unknown"),
        ((9, "Anna Vorn"), "ana-1", "spelling"),
        ((9, "Anna Vron"), None, "unknown"),
        ((9, "Bo Kell"), None, "unknown"),
        ((9, "CD Dorn"), "cy", "name"),
        ((10, "Ana Vorn"), "ana-2", "colleagues"),
        ((11, "Zoe Tane"), "zoe", "name"),
        ((11, "ИВАН ПЕТРОВ"), "ivan", "name"),
        ((11, "李明"), "li", "name"),
        ((11, "Анна Орлова"), None, "unknown"),
    ],
)
def test_resolves_mention_by_strongest_distinguishing_signal(
    decided, mention, profile_id, basis
):
    assert (decided[mention].profile_id, decided[mention].basis) == (profile_id, basis)


def test_unmatched_mentions_share_person_id_only_within_same_team(decided):
    assert (
        decided[3, "Eve Tane"].person_id
        == decided[8, "Eve Tane"].person_id
        != decided[4, "Eve Tane"].person_id
    )


def test_drops_invalid_credited_names(decided):
    assert [mention for scrape_id, mention in decided if scrape_id == 5] == ["ana vorn"]


def test_most_credited_names_resolve_to_their_linked_profile(spark, data_dir):
    rows = mention_disambiguation(spark, data_dir).collect()
    predictions = {row[:2]: row.profile_id for row in rows}
    assert len(predictions) == len(rows) and all(row.person_id for row in rows)
    assert set(predictions.values()) <= {None, *plain_results.profiles(data_dir)}
    matches = [
        predictions[article.scrape_id, name] == plain_text.tail(link)
        for article in plain_results.articles(data_dir)
        if len(article.lawyer_names) == len(article.lawyer_link)
        for name, link in zip(article.lawyer_names, article.lawyer_link)
        if predictions.get((article.scrape_id, name))
        and plain_text.tail(link) in plain_results.profiles(data_dir)
    ]
    assert sum(matches) >= 0.95 * len(matches)


def test_resolves_ambiguous_names_when_their_links_are_held_out(spark, data_root):
    dataset_dir = f"{data_root}/sf0.01"
    profiles = plain_results.profiles(dataset_dir)
    ids_by_name = plain_results.group_by_key(
        (plain_text.key_of(record.name), pid) for pid, record in profiles.items()
    )
    ground_truth, articles = {}, []
    for article in plain_results.articles(dataset_dir):
        scrape_id, names, links = (
            article.scrape_id,
            article.lawyer_names,
            list(map(plain_text.tail, article.lawyer_link)),
        )
        name_link_pairs = (
            zip(names, links) if scrape_id % 2 and len(names) == len(links) else []
        )
        candidates = {
            name: ids_by_name.get(plain_text.key_of(name), []) for name in names
        }
        held_out = {
            name: link
            for name, link in name_link_pairs
            if name and link in candidates[name] and len(candidates[name]) > 1
        }
        ground_truth |= {
            (scrape_id, " ".join(name.split())): link for name, link in held_out.items()
        }
        remaining_links = [link for link in links if link not in held_out.values()]
        articles.append((scrape_id, names, remaining_links, article.capabilities, None))

    rows = disambiguate_mentions(
        spark.createDataFrame(articles, ARTICLE_SCHEMA),
        inputs.profiles(spark, dataset_dir),
    ).collect()
    predictions = {
        row[:2]: row.profile_id
        for row in rows
        if row.n_candidates > 1 and row[:2] in ground_truth
    }
    resolved = {
        mention_key: profile_id
        for mention_key, profile_id in predictions.items()
        if profile_id
    }
    assert len(predictions) >= 40
    assert len(resolved) >= 0.8 * len(predictions)
    assert len(resolved.items() & ground_truth.items()) >= 0.9 * len(resolved)
