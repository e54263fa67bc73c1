"""Pseudonymize PII with keyed, format-preserving surrogates, using only DataFrame functions.

Mentions are detected by regex and normalized to entities. Each entity's surrogate is generated from
a keyed hash of its value, and regenerated if it collides with a real value or another surrogate in
the corpus. An entity therefore gets the same surrogate everywhere, and no two entities share one.
"""

import hashlib
from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm import pii_kinds as kinds
from quayside.llm.columns import temp_column_name
from quayside.operators.joins import lookup
from quayside.sources.scratch import IterationCheckpoint, materialize

_ENTITY_KEY = ("kind", "value")
_IDENTIFIER_PATTERN = "|".join(kind.pattern for kind in kinds.IDENTIFIERS)
# No mention starts with a lowercase word followed by another word, which rules out most words.
_MENTION_START = kinds.WORD_START + r"(?!\s|\p{Ll}++[,.]?\s\p{L})"


def _dispatch_by_kind(
    build_expr: Callable[[kinds.PiiKind], Column | str | bool],
) -> Column:
    return F.coalesce(
        *(F.when(F.col("kind") == kind.name, build_expr(kind)) for kind in kinds.KINDS)
    )


def _mention_pattern(text: Column) -> Column:
    """Build a regex matching all identifiers and each word of any full name found in `text`."""
    full_names = F.array_join(
        F.regexp_extract_all(text, F.lit(kinds.FULL_NAME), 1), " "
    )
    name_words = F.array_distinct(
        F.regexp_extract_all(full_names, F.lit(kinds.NAME_WORD), 0)
    )
    alternatives = F.concat_ws("|", F.lit(_IDENTIFIER_PATTERN), name_words)
    return F.concat(
        F.lit(f"{_MENTION_START}(?:"), alternatives, F.lit(f"){kinds.WORD_END}")
    )


def _interleave(segments: Column, replacements: Column) -> Column:
    return F.array_join(
        F.zip_with(
            segments, replacements, lambda seg, repl: F.concat_ws("", seg, repl)
        ),
        "",
    )


def _text_key(text: Column) -> Column:
    return F.unhex(F.sha2(text, 224))


def find_mentions(docs: DataFrame) -> DataFrame:
    """Return one row per `mention` in each distinct text, keyed by `text_key` and `position`.

    `position` is the index among the text's mentions, `body` is the part to replace, and `kind` and
    `value` identify the entity. `value` is null if the mention fails validation, such as a card
    number with an invalid check digit.
    """
    text = F.col("text").cast("string")
    mention = F.col("mention")
    matches = F.regexp_extract_all(text, _mention_pattern(text), 0).alias("mentions")
    # Use posexplode_outer so the optimizer does not infer a filter that re-evaluates the regexes.
    exploded = docs.select(_text_key(text).alias("text_key"), matches).select(
        "text_key", F.posexplode_outer("mentions").alias("position", "mention")
    )
    kind = F.coalesce(
        *(F.when(mention.rlike(f"^{k.pattern}$"), k.name) for k in kinds.KINDS)
    )
    body = _dispatch_by_kind(lambda k: F.regexp_extract(mention, f"^{k.pattern}$", 1))

    def normalize_value(kind: kinds.PiiKind) -> Column:
        value = F.array_join(
            F.regexp_extract_all("body", F.lit(kind.significant), 0), ""
        )
        value = value if kind.exact_case else F.lower(value)
        return F.when(kind.is_valid(value), value) if kind.is_valid else value

    classified = exploded.where(mention.isNotNull()).distinct().withColumn("kind", kind)
    return classified.withColumn("body", body).withColumn(
        "value", _dispatch_by_kind(normalize_value)
    )


def assign_surrogates(mentions: DataFrame, key: str) -> DataFrame:
    """Assign each (`kind`, `value`) a `surrogate` distinct from other surrogates and real values.

    If several entities generate the same unused surrogate, the smallest value gets it. Known given
    names are permuted instead, so their surrogates are unique but may equal another real value.
    """
    kind = F.col("kind")
    value = F.col("value")
    checkpoint = IterationCheckpoint("surrogates")
    given_name_surrogate = F.try_element_at(kinds.given_name_surrogates(key), value)
    entities = mentions.where(value.isNotNull()).select(*_ENTITY_KEY).distinct()
    entities = entities.withColumn(
        "surrogate", F.when(kind == kinds.NAME.name, given_name_surrogate)
    )
    for attempt in count():
        attempt_key = hashlib.sha256(f"{attempt}:{key}".encode()).hexdigest()
        seed = F.sha2(
            F.concat(F.lit(attempt_key), F.sha2(F.concat_ws(":", *_ENTITY_KEY), 256)),
            256,
        )
        candidate = _dispatch_by_kind(lambda k: k.draw(value, F.col("seed"), attempt))
        pending = entities.where("surrogate is null").withColumn("seed", seed)
        candidates = pending.groupBy("kind", candidate.alias("drawn")).agg(
            F.min("value").alias("value")
        )
        reserved = entities.select(
            "kind", F.explode(F.array("value", "surrogate")).alias("drawn")
        )
        assigned = lookup(
            entities, candidates.join(reserved, ["kind", "drawn"], "anti"), _ENTITY_KEY
        )
        surrogate = F.coalesce("surrogate", "drawn").alias("surrogate")
        entities = checkpoint.advance(assigned.select(*_ENTITY_KEY, surrogate))
        if not entities.where("surrogate is null").count():
            return entities


def _format_replacement() -> Column:
    """Format a surrogate with the original mention's prefix, separators and case."""

    def match_case(old: Column, new: Column) -> Column:
        return F.when(old != F.lower(old), F.upper(new)).otherwise(new)

    mention = F.col("mention")
    significant = _dispatch_by_kind(lambda kind: kind.significant)
    old_characters = F.regexp_extract_all("body", significant, 0)
    new_characters = F.zip_with(
        old_characters, kinds.split_chars(F.col("surrogate")), match_case
    )
    prefix = F.left(mention, F.length(mention) - F.length("body"))
    replaced = F.concat(
        prefix, _interleave(F.split("body", significant), new_characters)
    )
    return F.when(F.col("surrogate").isNull(), mention).otherwise(replaced)


def replace_pii(docs: DataFrame, key: str) -> DataFrame:
    """Replace PII throughout `text` and add the replacement count as `n_replaced`.

    Covers the `IDENTIFIERS` and names that follow a title or start with a known given name, plus
    standalone words of those names in the same text. Surrogates preserve the kind, format, case,
    script and check digit validity, as well as the gender of known given names and name suffixes.
    They are derived from the secret `key`: anyone with the key or access to this job's query plan
    can test guessed values. Real values remain in scratch storage until the application ends.

    Texts without PII, including null and empty ones, are returned unchanged. Ids are not used, so
    duplicate rows and null ids pass through. Empty input produces an empty result.
    """
    if not key:
        raise ValueError("the key must not be empty")
    mentions = materialize(find_mentions(docs), "mentions")
    with_surrogates = lookup(mentions, assign_surrogates(mentions, key), _ENTITY_KEY)
    replacements = F.array_sort(
        F.collect_list(F.struct("position", _format_replacement().alias("text")))
    )
    edits_by_text = with_surrogates.groupBy("text_key").agg(
        replacements["text"].alias("replacements"),
        F.count("surrogate").alias("n_replaced"),
    )
    edits_col = temp_column_name(docs)
    text = F.col("text").cast("string")
    edits = F.col(edits_col)
    edits_df = materialize(edits_by_text, "replacements").select(
        F.struct("*").alias(edits_col)
    )
    rewritten = _interleave(
        F.split(text, _mention_pattern(text)), edits["replacements"]
    )
    output_cols = {
        "text": F.when(edits["n_replaced"] > 0, rewritten).otherwise(text),
        "n_replaced": F.coalesce(edits["n_replaced"], F.lit(0)),
    }
    # The replacements grow with the corpus, so use a sort-merge join rather than a broadcast.
    joined = docs.join(
        edits_df.hint("merge"), _text_key(text) == edits["text_key"], "left"
    )
    return joined.withColumns(output_cols).drop(edits_col)
