"""Licence detection by sentence matching. The scan is a single projection with no shuffle."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staygauge.llm.license_rules import CATEGORIES, CUES, RULES, SENTENCES, Rule
from staygauge.llm.rows import let, text_or_empty, with_struct_fields

# A sentence ends at a blank line or at ".", "!" or "?" before whitespace, except "v." and "ver.".
# A single line break is not a boundary, because licence headers are line-wrapped.
_SENTENCE_END = r"[.!?](?<!\bv\.)(?<!\bver\.)\s|\n[ \t\r]*+\n"


def _has_cue(lower_text: Column, cues: Sequence[str]) -> Column:
    return reduce(operator.or_, (lower_text.contains(cue) for cue in cues))


def _normalise_sentence(sentence: Column) -> Column:
    normalised = F.replace(sentence, F.lit("licenc"), F.lit("licens"))
    normalised = F.replace(normalised, F.lit("©"), F.lit(" copyright "))
    return F.regexp_replace(
        F.concat(F.lit(" "), normalised, F.lit(" ")), r"[^\p{L}\p{N}]+", " "
    )


def _whole_words(pattern: str) -> str:
    return f"(?<= )(?:{pattern})(?= )"


def _with_word_boundaries(sentence: Column, patterns: Mapping[str, str]) -> Column:
    """Return the ids of the patterns in a sentence, in order; a list or heading may have several."""
    tagged = _normalise_sentence(sentence)
    for sentence_id, pattern in patterns.items():
        tagged = F.regexp_replace(tagged, _whole_words(pattern), sentence_id)
    return F.regexp_extract_all(tagged, F.lit("[A-Z][A-Z0-9_]*"), 0)


def _match_sentence_ids(patterns: Mapping[str, str], cues: Sequence[str]) -> Column:
    def extract_ids(lower_text: Column) -> Column:
        sentences = F.filter(
            F.split(lower_text, _SENTENCE_END), lambda s: _has_cue(s, cues)
        )
        ids = F.flatten(
            F.transform(sentences, lambda s: _with_word_boundaries(s, patterns))
        )
        return F.when(_has_cue(lower_text, cues), ids).otherwise(F.array())

    return let(F.lower(text_or_empty()), extract_ids)


def _matching_rules(sentence_ids: Column, rules: Sequence[Rule]) -> Column:
    """Return the indices of the matching rules, ordered by position in the text.

    Rules are applied in order, each replacing the ids it matches with ``#`` and its own index.
    """
    sequence = F.concat(F.lit(" "), F.array_join(sentence_ids, " "), F.lit(" "))
    for index, rule in enumerate(rules):
        pattern, replacement = _whole_words(rule.sequence), f"#{index}"
        if rule.last_resort:
            pattern, replacement = f"^(?!.*#).*?{pattern}", f" {replacement}"
        sequence = F.regexp_replace(sequence, pattern, replacement)
    rule_indices = F.regexp_extract_all(sequence, F.lit("#([0-9]+)"), 1)
    return F.array_distinct(rule_indices).cast("array<int>")


def scan_licenses(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    sentences: Mapping[str, str] = SENTENCES,
    cues: Sequence[str] = CUES,
) -> DataFrame:
    """Detect the licences granted anywhere in each document's text.

    Adds ``license_sentences`` (matched sentence ids, in order), ``licenses`` (distinct, in order
    of first mention) and ``license_category`` (their most restrictive category). Text that is
    null, empty or grants no licence gets empty arrays and the category ``none``. A grant of an
    unrecognised licence is reported as ``Unknown``. Duplicate rows get the same result.
    """
    license_names = F.lit([rule.license for rule in rules])
    strictness = F.lit([CATEGORIES.index(rule.category) for rule in rules])

    def build_result(sentence_ids: Column, rule_indices: Column) -> Column:
        max_strictness = F.array_max(
            F.transform(rule_indices, lambda index: strictness[index])
        )
        category = F.coalesce(
            F.get(F.lit(list(CATEGORIES)), max_strictness), F.lit("none")
        )
        return F.struct(
            sentence_ids.alias("license_sentences"),
            F.transform(rule_indices, lambda index: license_names[index]).alias(
                "licenses"
            ),
            category.alias("license_category"),
        )

    def classify(sentence_ids: Column) -> Column:
        matched = F.when(F.size(sentence_ids) > 0, _matching_rules(sentence_ids, rules))
        return let(
            matched.otherwise(F.array()),
            lambda indices: build_result(sentence_ids, indices),
        )

    return with_struct_fields(docs, let(_match_sentence_ids(sentences, cues), classify))
