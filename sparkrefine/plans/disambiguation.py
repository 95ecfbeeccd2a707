"""Entity resolution: identify mentions of the same person across articles and link them to profiles.

Each mention is first normalised to a *name form*: 'orvia kelvorn' for a full name and 'o kelvorn' for initials. A form
that matches exactly one profile resolves directly. If it matches several, the article's *evidence* decides: the
profiles it links to, their teams and offices, and its practice areas. A piece of evidence votes for a candidate only
if no other candidate shares it. This is precomputed per form and evidence value, so a mention is never compared with
every candidate. A form that matches no profile is treated as a misspelling if the article links to a profile with a
similar name. The remaining unlinked mentions are clustered by form and by the teams associated with their articles.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    bit_or,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    inline,
    levenshtein,
    lit,
    lower,
    map_from_arrays,
    max_by,
    regexp_extract,
    regexp_replace,
    struct,
    transform,
    trim,
    upper,
    when,
)

from sparkrefine.functions.decoding import name_key
from sparkrefine.functions.spans import Tagger
from sparkrefine.functions.text import single_spaced
from sparkrefine.models.rule_tagger import tag_capitalised_runs
from sparkrefine.operators.columns import filter_non_empty
from sparkrefine.operators.components import connected_components, edges_by_overlap
from sparkrefine.operators.people import find_people
from sparkrefine.operators.relational import lookup, shared_values
from sparkrefine.operators.similarity import MAX_DISTANCE, near_matches
from sparkrefine.plans.lawyer_network import detect_teams
from sparkrefine.plans.lawyers import normalized_labels, linked_profile_ids
from sparkrefine.plans.name_matching import initial_and_surname
from sparkrefine.plans.news import with_clean_text
from sparkrefine.workspace import materialize

# Weight of each kind of evidence. A kind counts once per candidate, so each outweighs all weaker kinds combined.
# Ties are broken by support: how many of the article's linked profiles and practice areas back the candidate.
CLUE_WEIGHTS = {"link": 16, "spelling": 8, "colleagues": 4, "office": 2, "practice": 1}

# Key of a case: all mentions of one name form in one article, which are resolved together.
_CASE = ["scrape_id", "form"]

# Articles whose linked profiles have at most this many name forms are prefiltered for misspellings pairwise.
_FEW_FORMS = 64


def _with_name_key(df: DataFrame, name: str) -> DataFrame:
    """Add a normalised ``key``: the name's ASCII words, or its case-folded words if it is entirely non-Latin."""
    case_folded = trim(regexp_replace(lower(upper(name)), r"[^\p{L}\p{M}]+", " "))
    keyed_df = df.withColumn("key", name_key(col(name)))
    return keyed_df.withColumn(
        "key", when(col("key") != "", col("key")).otherwise(case_folded)
    )


def _given_name_and_surname(key: Column) -> Column:
    """Return the first and last word. A single word counts as a full name only in caseless scripts such as Chinese."""
    return regexp_replace(regexp_extract(key, r"^.* .*|^\p{Lo}.+", 0), " .* ", " ")


def _explode_evidence(**values_by_kind: Column) -> Column:
    """Explode the given arrays into one (``kind``, ``clue``) row per non-null element."""

    def with_kind(kind: str, values: Column) -> Column:
        return transform(
            values, lambda value: struct(lit(kind).alias("kind"), value.alias("clue"))
        )

    return inline(
        concat(
            *(with_kind(kind, array_compact(v)) for kind, v in values_by_kind.items())
        )
    )


def _summarize_articles(articles: DataFrame, tagger: Tagger | None) -> DataFrame:
    """Extract the article fields needed downstream, materialized so that the text is read only once."""
    tagged_df = find_people(with_clean_text(articles), "clean_text", tagger)
    names = transform(
        concat("lawyer_names", "people"), lambda name: trim(single_spaced(name))
    )
    summaries = tagged_df.select(
        "scrape_id",
        array_distinct(names).alias("names"),
        linked_profile_ids().alias("members"),
        normalized_labels("capabilities").alias("areas"),
    )
    return materialize(summaries, "article-digests")


def _extract_mentions(summaries: DataFrame) -> DataFrame:
    """Return the possible person names in each article, with their normalised ``form``."""
    names = summaries.select("scrape_id", explode("names").alias("mention")).filter(
        ~col("mention").contains("&")
    )
    keyed_df = _with_name_key(names, "mention")
    is_abbreviated = col("mention").rlike(r"^(?:\p{Lu}\.?){1,4} .*\p{Ll}")
    form = when(is_abbreviated, initial_and_surname(col("key"))).otherwise(
        _given_name_and_surname(col("key"))
    )
    return materialize(
        filter_non_empty(keyed_df.withColumn("form", form), "form").drop("key"),
        "mentions",
    )


def _build_profile_features(profiles: DataFrame, team_of: DataFrame) -> DataFrame:
    """Return each profile's name ``forms`` and evidence. A hyphenated surname also matches on its first part."""
    key = col("key")
    short_key = when(
        col("name").rlike(r"\p{Pd}[\p{L}\p{M}]++$"), regexp_replace(key, " [^ ]+$", "")
    )
    forms = (
        to_form(name)
        for name in (key, short_key)
        for to_form in (_given_name_and_surname, initial_and_surname)
    )
    profile_features = _with_name_key(profiles, "name").select(
        col("id").alias("profile_id"),
        array_distinct(array_compact(array(*forms))).alias("forms"),
        normalized_labels("locations").alias("offices"),
        normalized_labels("practices").alias("practices"),
    )
    return materialize(
        profile_features.join(team_of, "profile_id", "full"), "profile-clues"
    )


def _linked_profiles(summaries: DataFrame, profile_features: DataFrame) -> DataFrame:
    return lookup(
        summaries.select("scrape_id", explode("members").alias("profile_id")),
        profile_features,
        ["profile_id"],
    )


def _article_evidence(summaries: DataFrame, linked_df: DataFrame) -> DataFrame:
    """Return each article's evidence with its ``support``: how many linked profiles or practice areas provide it."""
    profile_evidence = linked_df.select(
        "scrape_id",
        _explode_evidence(colleagues=array("team_id"), office=col("offices")),
    )
    evidence = profile_evidence.union(
        summaries.select("scrape_id", _explode_evidence(practice=col("areas")))
    )
    return evidence.groupBy("scrape_id", "kind", "clue").agg(
        count("*").alias("support")
    )


def _context_votes(
    ambiguous_df: DataFrame, candidates: DataFrame, article_evidence: DataFrame
) -> DataFrame:
    """Return a vote for each piece of article evidence that matches exactly one candidate."""
    evidence = _explode_evidence(
        colleagues=array("team_id"), office=col("offices"), practice=col("practices")
    )
    unique_evidence = (
        candidates.select("form", "profile_id", evidence)
        .groupBy("form", "kind", "clue")
        .agg(F.min("profile_id").alias("elected"), count("*").alias("n_holders"))
        .filter(col("n_holders") == 1)
    )
    votes = shared_values(
        ambiguous_df,
        article_evidence,
        materialize(unique_evidence, "telling-clues"),
        ["kind", "clue"],
    )
    return votes.select(*_CASE, "kind", "elected", "support")


def _misspelling_candidates(
    unmatched_df: DataFrame, linked_forms: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the unmatched cases that may be misspellings, and their possible correct forms (``meant``).

    Most unmatched names resemble no profile linked from their article and can be dropped before the similarity join.
    This prefilter costs O(names * links), so articles with many links skip it and keep all their names and forms.
    """
    forms = collect_set("meant")
    near = col("near")
    article_forms = linked_forms.groupBy("scrape_id").agg(
        when(array_size(forms) <= _FEW_FORMS, forms).alias("near")
    )
    similar_forms = F.filter(
        near, lambda linked_form: levenshtein("form", linked_form, MAX_DISTANCE) > 0
    )
    compared_df = lookup(
        unmatched_df, article_forms, ["scrape_id"], "inner"
    ).withColumn("near", similar_forms)
    possible_typos = materialize(
        compared_df.filter(near.isNull() | (array_size(near) > 0)), "suspects"
    )
    high_fanout_articles = (
        possible_typos.filter(near.isNull()).select("scrape_id").distinct()
    )
    unfiltered_forms = lookup(
        linked_forms, high_fanout_articles, ["scrape_id"], "semi"
    ).select("meant")
    return possible_typos.select(*_CASE), unfiltered_forms.union(
        possible_typos.select(explode(near))
    )


def _link_votes(
    ambiguous_df: DataFrame, unmatched_df: DataFrame, linked_df: DataFrame
) -> DataFrame:
    """Return a vote for each linked profile that exactly matches an ambiguous form or fuzzy-matches an unmatched one."""
    linked_forms = linked_df.select(
        "scrape_id", explode("forms").alias("meant"), col("profile_id").alias("elected")
    )
    linked_forms = materialize(linked_forms, "linked-forms")
    possible_typos, target_forms = _misspelling_candidates(unmatched_df, linked_forms)
    similar_pairs = near_matches(possible_typos.select("form"), target_forms)
    fuzzy_df = lookup(possible_typos, similar_pairs, ["form"], "inner").select(
        *_CASE, "meant", lit("spelling").alias("kind")
    )
    exact_df = ambiguous_df.select(
        *_CASE, col("form").alias("meant"), lit("link").alias("kind")
    )
    votes = exact_df.union(fuzzy_df).join(
        linked_forms.hint("merge"), ["scrape_id", "meant"]
    )
    return votes.select(*_CASE, "kind", "elected", lit(1).alias("support"))


def _select_top_candidates(votes: DataFrame) -> DataFrame:
    """Return the highest-scoring candidate for each article and form, omitting cases that end in a tie."""
    weight = map_from_arrays(lit(list(CLUE_WEIGHTS)), lit(list(CLUE_WEIGHTS.values())))[
        col("kind")
    ]
    scores = votes.groupBy(*_CASE, "elected").agg(
        bit_or(weight).alias("score"),
        F.sum("support").alias("support"),
        max_by("kind", weight).alias("kind"),
    )
    # There is no tie if the first and last candidate with the top score and support are the same.
    return (
        scores.groupBy(*_CASE)
        .agg(
            F.max(struct("score", "support", "elected", "kind")).alias("last"),
            F.min(struct(-col("score"), -col("support"), "elected")).alias("first"),
        )
        .filter(col("last.elected") == col("first.elected"))
        .select(*_CASE, "last.elected", "last.kind")
    )


def _resolve_mentions(
    mentions: DataFrame,
    profile_features: DataFrame,
    linked_df: DataFrame,
    article_evidence: DataFrame,
) -> DataFrame:
    """Return ``n_candidates``, the matched ``profile_id`` and the match ``basis`` for each article and form."""
    n_candidates = col("n_candidates")
    candidates = profile_features.withColumn("form", explode("forms"))
    form_counts = candidates.groupBy("form").agg(
        count("*").alias("n_candidates"), F.min("profile_id").alias("only")
    )
    cases = materialize(
        lookup(mentions.select(*_CASE).distinct(), form_counts, ["form"]).na.fill(0),
        "cases",
    )

    ambiguous_df, unmatched_df = (
        cases.filter(cond).select(*_CASE)
        for cond in (n_candidates > 1, n_candidates == 0)
    )
    link_votes = materialize(
        _link_votes(ambiguous_df, unmatched_df, linked_df), "link-votes"
    )
    # A link outweighs all other evidence combined, so cases with exactly one linked candidate need no context votes.
    resolved_df = link_votes.groupBy(*_CASE).count().filter(col("count") == 1)
    unresolved_df = materialize(
        ambiguous_df.join(resolved_df, _CASE, "anti"), "unsettled-cases"
    )
    best_matches = _select_top_candidates(
        _context_votes(unresolved_df, candidates, article_evidence).union(link_votes)
    )
    default_basis = (
        when(n_candidates == 0, "unknown")
        .when(n_candidates == 1, "name")
        .otherwise("ambiguous")
    )
    return cases.join(best_matches, _CASE, "left").select(
        *_CASE,
        n_candidates,
        when(n_candidates == 1, col("only"))
        .otherwise(col("elected"))
        .alias("profile_id"),
        coalesce("kind", default_basis).alias("basis"),
    )


def _cluster_unlinked_mentions(
    unlinked_df: DataFrame, article_evidence: DataFrame
) -> DataFrame:
    """Assign the same ``stranger_id`` to mentions of one form whose articles are connected through shared teams."""
    nodes = unlinked_df.select(
        concat_ws("#", "form", "scrape_id").alias("node"), *_CASE
    )
    article_teams = article_evidence.filter(col("kind") == "colleagues").select(
        "scrape_id", "clue"
    )
    components = connected_components(
        nodes,
        edges_by_overlap(nodes.select("node", "form", "scrape_id"), article_teams),
    )
    return components.select(*_CASE, col("component").alias("stranger_id"))


def disambiguate_mentions(
    articles: DataFrame,
    profiles: DataFrame,
    tagger: Tagger | None = tag_capitalised_runs,
    team_of: DataFrame | None = None,
) -> DataFrame:
    """Resolve the names in each cleaned article's credits or text to people, returning one row per article and name.

    Mentions of the same person share a ``person_id``, which is the ``profile_id`` if a profile was matched.
    ``n_candidates`` is the number of profiles with that name. ``basis`` is 'name' if there was only one, otherwise the
    strongest kind of evidence for the match, or 'ambiguous' or 'unknown' if no profile was matched.

    The default ``tagger`` tags every run of capitalised words, so 'unknown' mentions include companies and places.
    ``team_of`` is a materialized table of ``profile_id`` and ``team_id``; if omitted, teams are detected from articles.
    """
    summaries = _summarize_articles(articles, tagger)
    mentions = _extract_mentions(summaries)
    if team_of is None:
        team_of = detect_teams(
            summaries.select(col("scrape_id").alias("group"), "members")
        )
    profile_features = _build_profile_features(
        profiles, team_of.select("profile_id", "team_id")
    )
    linked_df = _linked_profiles(summaries, profile_features)
    article_evidence = materialize(
        _article_evidence(summaries, linked_df), "article-clues"
    )
    resolutions = materialize(
        _resolve_mentions(mentions, profile_features, linked_df, article_evidence),
        "decisions",
    )

    unlinked_clusters = _cluster_unlinked_mentions(
        resolutions.filter(col("profile_id").isNull()), article_evidence
    )
    person_id = coalesce("profile_id", "stranger_id").alias("person_id")
    return (
        mentions.join(resolutions, _CASE)
        .join(unlinked_clusters, _CASE, "left")
        .select(
            "scrape_id", "mention", person_id, "profile_id", "n_candidates", "basis"
        )
    )
