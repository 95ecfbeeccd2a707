"""Alias resolution within a single document.

Alias lookup and deduplication both sort the document's names and compare adjacent entries. This avoids a shuffle
and runs in O(n log n), so it scales to texts with tens of thousands of mentions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    concat,
    flatten,
    get,
    lit,
    lower,
    replace,
    sort_array,
    struct,
    transform,
    trim,
    when,
)

from sparkrefine.functions.arrays import let, or_empty
from sparkrefine.functions.text import single_spaced


def extract_alias_definitions(nicknames: Column) -> Column:
    """Return the two lowercased aliases of each nickname match as structs of ``alias_name`` and ``canonical``."""

    def make_definition(match: Column, alias_field: str) -> Column:
        return struct(
            lower(match[alias_field]).alias("alias_name"),
            match["canonical"].alias("canonical"),
        )

    def make_definition_pair(match: Column) -> Column:
        return array(
            make_definition(match, "nick_alias"), make_definition(match, "plain_alias")
        )

    return flatten(transform(nicknames, make_definition_pair))


def _make_entry(
    key: Column, position: Column, name: Column, is_candidate: bool = True
) -> Column:
    return struct(
        key.alias("key"),
        lit(is_candidate).alias("is_candidate"),
        position.alias("position"),
        name.alias("name"),
    )


def _dedup_key(name: Column) -> Column:
    return lower(replace(trim(single_spaced(name)), lit("’"), lit("'")))


def _apply_alias_definitions(entries: Column) -> Column:
    """Resolve the first use of each name and drop later uses as duplicates.

    ``entries`` must be sorted, which places an alias's last definition immediately before its first use.
    """

    def resolve(entry: Column, index: Column) -> Column:
        previous = get(entries, index - 1)
        is_new_key = ~previous["key"].eqNullSafe(entry["key"])
        name = when(is_new_key, entry["name"]).otherwise(previous["name"])
        is_first_use = entry["is_candidate"] & (is_new_key | ~previous["is_candidate"])
        return when(
            is_first_use, _make_entry(_dedup_key(name), entry["position"], name)
        )

    return array_compact(transform(entries, resolve))


def _deduplicate_by_key(entries: Column) -> Column:
    return F.filter(
        entries,
        lambda entry, index: ~get(entries, index - 1)["key"].eqNullSafe(entry["key"]),
    )


def resolved_names(candidates: Column, definitions: Column) -> Column:
    """Replace aliases with their canonical names and deduplicate, preserving first-seen order and spelling.

    Aliases match case-insensitively anywhere in the document, and an alias's last definition takes precedence.
    Deduplication ignores case, extra whitespace and apostrophe style.
    """
    definition_entries = transform(
        or_empty(definitions),
        lambda pair, index: _make_entry(
            lower(pair["alias_name"]), index, pair["canonical"], is_candidate=False
        ),
    )
    candidate_entries = transform(
        array_compact(or_empty(candidates)),
        lambda name, index: _make_entry(lower(name), index, name),
    )
    resolved = let(
        sort_array(concat(definition_entries, candidate_entries)),
        _apply_alias_definitions,
    )
    distinct = let(sort_array(resolved), _deduplicate_by_key)
    return sort_array(
        transform(distinct, lambda entry: entry.dropFields("key", "is_candidate"))
    )["name"]
