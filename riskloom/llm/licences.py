"""Licence detection by rule-based sentence matching (German, Manabe and Inoue, 2010).

Texts are split into sentences, which are normalised and mapped to ids. Ordered rules then match
the sequence of ids. Everything runs in the scan stage, without a shuffle or Python UDFs.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.licence_rules import (
    CATEGORIES,
    LICENCE_KEYWORDS,
    RULES,
    SENTENCE_PATTERNS,
    LicenceRule,
)

# Licences are often line-wrapped inside comments, so a single line break does not end a sentence.
_SENTENCE_END = r"[.!?](?<!\b[vV]\.)\s|\n[ \t\r*#/;%-]*\n"

# Placeholder for an unknown sentence in a sequence. A rule may skip a few, such as list numbers.
_UNKNOWN_SENTENCE = "."
_MAX_SKIPPED_SENTENCES = 4


def scan_licences(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, licences, category, sentence_ids)`` for every row, regardless of its id.

    ``licences`` holds the sorted, distinct licence names, as SPDX identifiers where the text is
    specific enough. ``category`` is that of the most restrictive licence. ``sentence_ids`` lists
    the recognised sentences in text order. The category is ``none`` if no sentence is recognised,
    as for null or empty text, and ``unknown`` if the recognised sentences match no rule.
    """
    sentences = F.when(
        _has_licence_keyword(F.col("folded")), F.split("folded", _SENTENCE_END)
    )
    sequence = F.coalesce(
        F.array_join(F.transform(sentences, _match_sentence_ids), ""), F.lit("")
    )
    lowercase_df = docs.select("doc_id", F.lower("text").alias("folded"))
    sequences_df = lowercase_df.select("doc_id", sequence.alias("sequence"))
    has_known_sentence = F.col("sequence").contains("<")
    matched_rules = F.coalesce(
        F.when(has_known_sentence, _match_rules(F.col("sequence"))), F.array()
    )
    strictest_category = F.get(F.lit(list(CATEGORIES)), F.array_max("rules.strictness"))
    return sequences_df.withColumn("rules", matched_rules).select(
        "doc_id",
        F.sort_array(F.array_distinct("rules.licence")).alias("licences"),
        F.coalesce(
            strictest_category, F.when(has_known_sentence, "unknown"), F.lit("none")
        ).alias("category"),
        F.regexp_extract_all("sequence", F.lit(r"<(\w+)>")).alias("sentence_ids"),
    )


def _has_licence_keyword(lowercase_text: Column) -> Column:
    return reduce(
        or_, (lowercase_text.contains(keyword) for keyword in LICENCE_KEYWORDS)
    )


def _match_sentence_ids(sentence: Column) -> Column:
    """Return matching ids as ``<a><b>`` in text order, or ``_UNKNOWN_SENTENCE`` if none match."""
    words = F.regexp_replace(
        F.concat(F.lit(" "), sentence, F.lit(" ")), r"[^\p{L}\p{N}]+", " "
    )
    normalised = F.array(F.replace(words, F.lit("licenc"), F.lit("licens")))

    def match_patterns(text: Column) -> Column:
        candidates = [
            F.struct(
                F.regexp_instr(text, F.lit(f" (?:{pattern}) ")),
                F.lit(f"<{sentence_id}>"),
            )
            for sentence_id, pattern in SENTENCE_PATTERNS.items()
        ]
        matches = F.sort_array(
            F.filter(F.array(*candidates), lambda candidate: candidate["col1"] > 0)
        )
        return F.regexp_replace(
            F.array_join(matches["col2"], ""), "^$", _UNKNOWN_SENTENCE
        )

    return F.when(
        _has_licence_keyword(sentence), F.transform(normalised, match_patterns)[0]
    ).otherwise(_UNKNOWN_SENTENCE)


def _match_rules(sequence: Column) -> Column:
    """Return the matching rules, applying each to the sentences not consumed by earlier rules."""
    rules = F.array(*map(_rule_to_struct, RULES))

    def apply_rule(state: Column, rule: Column) -> Column:
        remaining = F.regexp_replace(state["rest"], rule["pattern"], "|").alias("rest")
        next_state = F.struct(
            remaining, F.array_append(state["found"], rule).alias("found")
        )
        return F.when(
            F.regexp_like(state["rest"], rule["pattern"]), next_state
        ).otherwise(state)

    empty_matches = F.array().cast(
        "array<struct<licence: string, strictness: int, pattern: string>>"
    )
    initial_state = F.struct(sequence.alias("rest"), empty_matches.alias("found"))
    return F.aggregate(rules, initial_state, apply_rule)["found"]


def _rule_to_struct(rule: LicenceRule) -> Column:
    skip_pattern = rf"\{_UNKNOWN_SENTENCE}{{0,{_MAX_SKIPPED_SENTENCES}}}"
    tokens = (token.partition("?") for token in rule.sentences.split())
    pattern = "".join(
        f"(?:<{sentence_id}>{skip_pattern}){quantifier}"
        for sentence_id, quantifier, _ in tokens
    )
    return F.struct(
        F.lit(rule.licence).alias("licence"),
        F.lit(CATEGORIES.index(rule.category)).alias("strictness"),
        F.lit(pattern).alias("pattern"),
    )
