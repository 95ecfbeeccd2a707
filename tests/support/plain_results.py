"""Pure-Python reference implementations of the queries that have no SQL equivalent.

Each query function is named after its query, takes the data directory and produces tuples in the query's column order.
"""

from collections import Counter, defaultdict
from functools import cache
from itertools import combinations, pairwise, product
from operator import attrgetter
from types import SimpleNamespace

import pyarrow.parquet as pq

from sparkrefine.queries.inputs import EARLIER_LOAD_TIME, LOAD_TIME
from tests.support import plain_text as text

TEXT_COLUMNS = ("headline", "datepublished", "text")
LIST_COLUMNS = ("capabilities", "lawyer_link", "lawyer_names")


@cache
def table(folder, name):
    return [
        SimpleNamespace(**row)
        for row in pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    ]


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def newest(rows, key, number):
    return {key(row): row for row in sorted(rows, key=attrgetter(number))}


def clean_source_rows(rows, site="newsroom", number="scrape_id", at=LOAD_TIME):
    for raw_row in newest(rows, attrgetter("url"), number).values():
        row = dict(vars(raw_row))
        row |= {name: text.decoded(row[name]) for name in ("url", *TEXT_COLUMNS)}
        row |= {name: text.decode_list(row[name]) for name in LIST_COLUMNS}
        slug = text.tail(row["url"])
        yield SimpleNamespace(
            **row,
            site=site,
            id=slug,
            hash_cols=text.hash_fields(row["url"], site, slug),
            at=at,
        )


@cache
def articles(folder):
    return list(clean_source_rows(table(folder, "news_scrapes")))


def briefs(folder):
    return list(clean_source_rows(table(folder, "deal_briefs"), "dealdesk", "fetch_id"))


@cache
def profiles(folder):
    records = newest(
        table(folder, "profile_crawls"),
        lambda record: text.tail(record.id),
        "record_id",
    )
    return {profile_id: record for profile_id, record in records.items() if profile_id}


def keys(values, key):
    return set(map(key, values or [])) - {None, ""}


def linked(article):
    return keys(article.lawyer_link, text.tail)


def components(nodes, edges):
    """Return (node, smallest node in its connected component, component size) for each node."""
    component = {node: {node} for node in nodes}
    for src, dst in edges:
        if component[src] is not component[dst]:
            merged = component[src] | component[dst]
            component.update(dict.fromkeys(merged, merged))
    return [(node, min(members), len(members)) for node, members in component.items()]


def count_cooccurrences(groups):
    member_counts = Counter(member for group in groups for member in group)
    pair_counts = Counter(
        pair for group in groups for pair in combinations(sorted(group), 2)
    )
    return [
        (a, b, n, member_counts[a] + member_counts[b] - n)
        for (a, b), n in pair_counts.items()
    ]


def config_projection(folder):
    return [
        (row.posted_on, row.belnr, row.amount, row.number)
        for row in table(folder, "ledger_entries")
    ]


def title_revenue_ranking(folder):
    products = []
    for title, rows in group_by_key(
        (text.label(text.decoded(r.title)), r) for r in table(folder, "listing_rows")
    ).items():
        amounts = [
            row.price * row.sales for row in rows if None not in (row.price, row.sales)
        ]
        if title:
            products.append(
                (
                    title,
                    len({row.id for row in rows} - {None}),
                    sum(amounts) if amounts else None,
                )
            )
    products.sort(key=lambda entry: (entry[2] is None, -(entry[2] or 0), entry[0]))
    return [(*entry, rank) for rank, entry in enumerate(products, 1)]


def news_clean(folder):
    return [tuple(vars(article).values()) for article in articles(folder)]


def news_people_rules(folder):
    for a in articles(folder):
        metadata = a.id, a.site, a.datepublished, a.headline, a.url, a.at
        yield from (
            (*metadata, link, "link_html", 1.0, None, None)
            for link in a.lawyer_link
            if link is not None
        )
        for name in text.people(text.prepared(a.text)):
            yield *metadata, None, "body_ml", text.confidence(name), name, text.key_of(
                name
            )


def news_full_run(folder):
    urls = {
        "clean": [article.url for article in articles(folder)],
        "raw": [scrape.url for scrape in table(folder, "news_scrapes")],
        "people": [row[4] for row in news_people_rules(folder)],
    }
    return [
        (name, len(values), len(set(values) - {None}), LOAD_TIME)
        for name, values in urls.items()
    ]


news_tables = news_full_run
stream_news_clean = news_clean
stream_news_people = news_people_rules


def news_upsert(folder):
    loads = group_by_key(
        (scrape.scraped_at < EARLIER_LOAD_TIME, scrape)
        for scrape in table(folder, "news_scrapes")
    )
    existing = list(clean_source_rows(loads[True], at=EARLIER_LOAD_TIME))
    updates = list(clean_source_rows(loads[False]))
    existing_keys = {article.hash_cols for article in existing}
    for hash_key, a in newest(
        existing + updates, attrgetter("hash_cols"), "scrape_id"
    ).items():
        action = (
            "inserted"
            if hash_key not in existing_keys
            else "updated" if a.at == LOAD_TIME else "kept"
        )
        yield hash_key, a.scrape_id, a.url, a.id, a.headline, a.lawyer_link, a.at, action


def news_edit_history(folder):
    def decode_column(scrape, name):
        value = getattr(scrape, name)
        return (
            text.decode_list(value)
            if name in LIST_COLUMNS
            else text.decoded(value or "")
        )

    for url, scrapes in group_by_key(
        (scrape.url, scrape) for scrape in table(folder, "news_scrapes")
    ).items():
        for old, new in pairwise(sorted(scrapes, key=attrgetter("scrape_id"))):
            changed = [
                name
                for name in TEXT_COLUMNS + LIST_COLUMNS
                if decode_column(old, name) != decode_column(new, name)
            ]
            if changed and url is not None:
                yield new.scrape_id, old.scrape_id, url, changed


def news_key_collisions(folder):
    by_key = group_by_key(
        ((name, getattr(a, name)), a)
        for a in articles(folder)
        for name in ("id", "hash_cols")
    )
    for (name, value), group in by_key.items():
        scrape_ids = [article.scrape_id for article in group]
        if value is not None and len(group) > 1:
            yield name, value, len(group), len({a.url for a in group} - {None}), min(
                scrape_ids
            ), max(scrape_ids)


def stack_site_feeds(folder):
    combined = [(a.scrape_id, a) for a in articles(folder)] + [
        (b.fetch_id, b) for b in briefs(folder)
    ]
    return [
        (
            a.site,
            source_id,
            a.id,
            a.url,
            a.headline,
            a.datepublished,
            a.capabilities,
            a.lawyer_link,
            a.hash_cols,
        )
        for source_id, a in combined
    ]


def deal_briefs_load(folder):
    loaded_urls = set()
    for _, brief in sorted(
        {row.fetch_id: row for row in table(folder, "deal_briefs")}.items(),
        reverse=True,
    ):
        published_date = text.parse_date(brief.datepublished)
        rejection_reasons = {
            "bad_type": (brief.type or "").strip(text.WHITESPACE).lower()
            != "deal brief",
            "no_url": not brief.url,
            "bad_date": brief.datepublished is not None and published_date is None,
            "superseded": brief.url in loaded_urls,
        }
        status = next(
            (reason for reason, applies in rejection_reasons.items() if applies),
            "loaded",
        )
        if status == "loaded":
            loaded_urls.add(brief.url)
        yield brief.fetch_id, status, brief.url, text.decoded(
            brief.headline
        ), published_date


def decode_web_text(folder):
    return [
        (
            s.scrape_id,
            *map(text.decoded, (s.url, s.headline, s.text)),
            text.decode_list(s.lawyer_names),
        )
        for s in table(folder, "news_scrapes")
    ]


def prepare_article_text(folder):
    return [
        (s.scrape_id, text.flatten_whitespace(s.text), text.prepared(s.text))
        for s in table(folder, "news_scrapes")
    ]


def person_name_keys(folder):
    scrapes = table(folder, "news_scrapes")
    return [
        (s.scrape_id, s.lawyer_names and list(map(text.key_of, s.lawyer_names)))
        for s in scrapes
    ]


def split_sentences(folder):
    for scrape in table(folder, "news_scrapes"):
        for position, (_, sentence) in enumerate(text.sentences(scrape.text), 1):
            yield scrape.scrape_id, position, sentence


def role_sentences(folder):
    return [row for row in split_sentences(folder) if text.has_role(row[2])]


def nickname_mentions(folder):
    for *sentence_key, sentence in role_sentences(folder):
        yield from (
            (*sentence_key, n, *variants)
            for n, (_, variants) in enumerate(text.nicknames(sentence), 1)
        )


def initials_mentions(folder):
    for *sentence_key, sentence in role_sentences(folder):
        yield from (
            (*sentence_key, n, mention)
            for n, (_, mention) in enumerate(text.initials(sentence), 1)
        )


def resolve_aliases(folder):
    for p in table(folder, "annotated_passages"):
        yield from (
            (p.passage_id, n, name)
            for n, name in enumerate(text.people(p.text, p.spans), 1)
        )


def role_context_flags(folder):
    for p in table(folder, "annotated_passages"):
        for position, span in enumerate(p.spans or [], 1):
            if text.is_valid(p.text, span):
                start, end = span["start_char"], span["end_char"]
                window = p.text[:start][-120:] + p.text[start : end + 120]
                yield p.passage_id, position, p.text[start:end], text.has_role(window)
            else:
                yield p.passage_id, position, None, None


def name_confidence(folder):
    raw_names = {
        name
        for scrape in table(folder, "news_scrapes")
        for name in scrape.lawyer_names or []
    } - {None}
    names = {text.decoded(name).strip(text.WHITESPACE) for name in raw_names}
    return [(name, float(text.shape(name)), text.confidence(name)) for name in names]


def extract_people_lists(folder):
    for p in table(folder, "annotated_passages"):
        confident_names = [
            name
            for name in text.people(p.text, p.spans)
            if text.confidence(name) >= 0.845
        ]
        yield p.passage_id, confident_names, list(map(text.confidence, confident_names))


def extraction_rule_quality(folder):
    passages = [
        p for p in table(folder, "annotated_passages") if None not in (p.text, p.spans)
    ]
    ground_truth = {
        (p.passage_id, start)
        for p in passages
        for start, _ in text.get_person_spans(p.text, p.spans)
    }
    for name, rule in ("nickname", text.nicknames), ("initials", text.initials):
        hits = [
            (p.passage_id, start) in ground_truth
            for p in passages
            for start, _ in text.find_in_role_sentences(rule, p.text)
        ]
        precision_recall = (
            sum(hits) / len(population) if population else None
            for population in (hits, ground_truth)
        )
        yield name, len(hits), sum(hits), len(ground_truth), *precision_recall


def article_links_to_profiles(folder):
    for article in articles(folder):
        for profile_id in linked(article):
            profile = profiles(folder).get(profile_id)
            yield article.scrape_id, profile_id, bool(
                profile
            ), profile and profile.name, profile and profile.job_title


def lawyer_activity_ranking(folder):
    dates = group_by_key(
        (profile_id, text.parse_date(a.datepublished))
        for a in articles(folder)
        for profile_id in linked(a)
    )
    for rank, profile_id in enumerate(
        sorted(profiles(folder), key=lambda pid: (-len(dates[pid]), pid)), 1
    ):
        valid_dates = list(filter(None, dates[profile_id]))
        date_range = min(valid_dates, default=None), max(valid_dates, default=None)
        yield profile_id, profiles(folder)[profile_id].name, len(
            dates[profile_id]
        ), *date_range, rank


def capability_monthly_trend(folder):
    def get_publication_month(article):
        published_date = text.parse_date(article.datepublished)
        return published_date and published_date.replace(day=1)

    groups = group_by_key(
        ((capability, get_publication_month(a)), linked(a))
        for a in articles(folder)
        for capability in keys(a.capabilities, text.label)
    )
    return [
        (*group_key, len(lawyer_sets), len(set().union(*lawyer_sets)))
        for group_key, lawyer_sets in groups.items()
    ]


def office_capability_coverage(folder):
    groups = group_by_key(
        (group_key, (a.scrape_id, profile_id))
        for a in articles(folder)
        for profile_id in linked(a) & profiles(folder).keys()
        for group_key in product(
            keys(profiles(folder)[profile_id].locations, text.label),
            keys(a.capabilities, text.label),
        )
    )
    return [
        (*group_key, *(len(set(ids)) for ids in zip(*links)))
        for group_key, links in groups.items()
    ]


def credited_names_to_profiles(folder):
    ids_by_name = group_by_key(
        (text.key_of(profile.name), profile_id)
        for profile_id, profile in profiles(folder).items()
    )
    return [
        (
            article.scrape_id,
            key,
            len(ids_by_name[key]),
            ids_by_name[key][0] if len(ids_by_name[key]) == 1 else None,
        )
        for article in articles(folder)
        for key in keys(article.lawyer_names, text.key_of)
    ]


def fuzzy_name_matches(folder):
    unmatched_keys = {
        key
        for _, key, n_profiles, _ in credited_names_to_profiles(folder)
        if not n_profiles
    }
    profile_keys = [
        (profile_id, text.key_of(profile.name))
        for profile_id, profile in profiles(folder).items()
    ]
    for name, (profile_id, key) in product(unmatched_keys, profile_keys):
        if (
            key
            and len(set(name) ^ set(key)) <= 4
            and text.edit_distance(name, key) <= 2
        ):
            yield name, profile_id, key, text.edit_distance(name, key)


def people_source_reconcile(folder):
    def count_by_match_key(names):
        tokenized_names = ((text.key_of(name) or "").split() for name in names)
        return Counter(
            f"{tokens[0][0]} {tokens[-1]}"
            for tokens in tokenized_names
            if len(tokens) > 1
        )

    for article in articles(folder):
        link_counts = count_by_match_key(
            profiles(folder)[pid].name
            for pid in linked(article) & profiles(folder).keys()
        )
        body_counts = count_by_match_key(text.people(text.prepared(article.text)))
        for key in link_counts | body_counts:
            source = (
                "both"
                if link_counts[key] and body_counts[key]
                else "link_html" if link_counts[key] else "body_ml"
            )
            yield article.scrape_id, key, link_counts[key], body_counts[key], source


def alias_dictionary(folder):
    entries = Counter()
    for article in articles(folder):
        matches = text.find_in_role_sentences(
            text.nicknames, text.prepared(article.text)
        )
        entries.update(
            {
                (alias.lower(), full_name)
                for _, (full_name, *aliases) in matches
                for alias in aliases
            }
        )
    names_per_alias = Counter(alias for alias, _ in entries)
    return [
        (alias, full_name, n_articles, names_per_alias[alias])
        for (alias, full_name), n_articles in entries.items()
    ]


def lawyer_pairs(folder):
    return count_cooccurrences([linked(article) for article in articles(folder)])


def lawyer_teams(folder):
    edges = [
        (a, b)
        for a, b, n_shared, n_union in lawyer_pairs(folder)
        if n_shared >= 2 and 5 * n_shared >= n_union
    ]
    return components(set().union(*map(linked, articles(folder))), edges)


def person_name_key(folder):
    return [
        (record.record_id, record.name, text.key_of(record.name))
        for record in table(folder, "profile_crawls")
    ]


def decode_string_columns(folder):
    return [
        (
            b.fetch_id,
            text.decoded(b.type),
            b.url,
            text.decoded(b.headline),
            text.decoded(b.text),
        )
        for b in table(folder, "deal_briefs")
    ]


def decode_string_array(folder):
    return [
        (brief.fetch_id, text.decode_list(brief.capabilities))
        for brief in table(folder, "deal_briefs")
    ]


def prepare_text(folder):
    return [
        (brief.fetch_id, text.prepared(brief.text))
        for brief in table(folder, "deal_briefs")
    ]


def extract_people(folder):
    extracted = (
        (fetch_id, text.people(body)) for fetch_id, body in prepare_text(folder)
    )
    return [
        (fetch_id, names, list(map(text.confidence, names)))
        for fetch_id, names in extracted
    ]


def score_mentions(folder):
    return [
        (fetch_id, *scored)
        for fetch_id, *arrays in extract_people(folder)
        for scored in zip(*arrays)
    ]


def filter_by_score(folder):
    return [
        (fetch_id, [name for name, score in zip(*arrays) if score >= 0.85])
        for fetch_id, *arrays in extract_people(folder)
    ]
