"""Finding license notices with ordered signature rules, in built-in functions and without a shuffle.

1. A text is cut into words once. Only the rules whose keyword is among them are tried.
2. Each of those runs over the words with their numbers written between them, so a match tells its own interval.
3. Matches inside a longer one are suppressed, and where the rest overlap, priority decides.
"""

import json
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biograft.llm.arrays import let, prefix_scan
from biograft.llm.documents import sanitized_text
from biograft.llm.license_rules import RULES, Rule
from biograft.runtime.scratch import evaluate_once

# Java looks listed characters up in one table, but tests ranges one after another, which is several times slower.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD = f"[^{_SEPARATORS}]+"
_WORD_INDEX = r"(?:<\d++>)"
_RULE_SCHEMA = "rule int, label string, priority int, confidence double"
_RULES_BY_KEYWORD_SCHEMA = f"map<string, array<struct<{_RULE_SCHEMA}, pattern string>>>"
_MATCHES_SCHEMA = f"array<struct<first_word int, last_word int, {_RULE_SCHEMA}>>"


def scan_licenses(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add ``n_words``, all ``matches``, the ``detections`` that stay of them, their ``labels`` and a ``score``.

    Words end at ASCII characters other than letters and digits, and A-Z count as a-z. A match has
    ``first_word`` and ``last_word``, from 0, the number of its ``rule``, and that rule's ``label``,
    ``priority`` and ``confidence``. ``labels`` are distinct and sorted; ``score`` is the highest confidence.
    Two matches of equal priority that only overlap both stay; of two on the same words, the earlier rule's does.

    A null or empty text has no words, empty lists and score 0. Every row is scanned on its own, so repeated
    rows stay. Other columns are kept, except those of the same names.
    """
    others = documents.drop("n_words", "matches", "detections", "labels", "score")
    found = let(
        F.regexp_extract_all(sanitized_text(), F.lit(_WORD), 0),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            _find_matches(words, rules).alias("matches"),
        ),
    )
    resolved = evaluate_once(
        others.select("*", F.inline(F.array(found))),
        detections=_resolve_overlaps(F.col("matches")),
    )
    labels = F.sort_array(F.array_distinct("detections.label"))
    return resolved.withColumns(
        {
            "labels": labels,
            "score": F.nvl(F.array_max("detections.confidence"), F.lit(0.0)),
        }
    )


def _find_matches(words: Column, rules: Sequence[Rule]) -> Column:
    """All matches, by first word; of those that start together, the longest and then the strongest comes first."""
    by_keyword = defaultdict(list)
    for number, rule in enumerate(rules):
        by_keyword[rule.keyword].append(
            {"rule": number, **vars(rule), "pattern": _build_rule_pattern(rule)}
        )
    table = F.from_json(F.lit(json.dumps(by_keyword)), _RULES_BY_KEYWORD_SCHEMA)
    keywords = F.transform(
        F.filter(words, lambda word: F.lower(word).isin(list(by_keyword))), F.lower
    )
    gated = F.flatten(
        F.transform(F.array_distinct(keywords), lambda keyword: table[keyword])
    )
    numbered = F.array_join(
        F.transform(
            words, lambda word, place: F.concat(F.lit("<"), place, F.lit(">"), word)
        ),
        "",
    )

    def tried(chosen: Column) -> Column:
        every = let(
            numbered,
            lambda text: F.flatten(
                F.transform(chosen, lambda rule: _extract_sortable_matches(text, rule))
            ),
        )
        return F.when(F.size(chosen) > 0, F.sort_array(every)["match"]).otherwise(
            F.array().cast(_MATCHES_SCHEMA)
        )

    return let(gated, tried)


def _build_rule_pattern(rule: Rule) -> str:
    """The signature as a pattern over numbered words. It ignores the case of A-Z, and of no other letters."""
    lowered = rule.signature.encode().lower().decode()
    return f"(?i){_WORD_INDEX}(?:{lowered.replace('_', '[^<]++').replace(' ', _WORD_INDEX)})(?![^<])"


def _extract_sortable_matches(numbered: Column, rule: Column) -> Column:
    def described(matched: Column) -> Column:
        first = (
            F.substring_index(F.substr(matched, F.lit(2)), ">", 1)
            .cast("int")
            .alias("first_word")
        )
        last = (
            F.substring_index(F.substring_index(matched, "<", -1), ">", 1)
            .cast("int")
            .alias("last_word")
        )
        match = F.struct(
            first,
            last,
            *(
                rule[name].alias(name)
                for name in ("rule", "label", "priority", "confidence")
            ),
        )
        return F.struct(
            first,
            (-last).alias("longest"),
            (-rule.priority).alias("strongest"),
            match.alias("match"),
        )

    return F.transform(F.regexp_extract_all(numbered, rule.pattern, 0), described)


def _resolve_overlaps(matches: Column) -> Column:
    """Without the matches that an earlier one contains, and then without those that overlap a stronger one.

    Once none contains another, no two share a first or a last word. So all that overlap a match lie
    fewer places away from it than it has words.
    """

    def uncontained(reach: Column) -> Column:
        return F.filter(
            matches,
            lambda match, place: match.last_word
            > F.nvl(F.get(reach, place - 1), F.lit(-1)),
        )

    def undefeated(outer: Column) -> Column:
        def stays(match: Column, place: Column) -> Column:
            width = match.last_word - match.first_word
            return ~F.exists(
                F.sequence(place - width, place + width),
                lambda near: _overrides_match(F.get(outer, near), match),
            )

        return F.filter(outer, stays)

    return let(let(prefix_scan(matches.last_word, F.greatest), uncontained), undefeated)


def _overrides_match(rival: Column, match: Column) -> Column:
    overlap = (rival.first_word <= match.last_word) & (
        match.first_word <= rival.last_word
    )
    return F.nvl((rival.priority > match.priority) & overlap, F.lit(False))
