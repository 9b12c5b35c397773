"""Quality rules over whole texts: a threshold table compiled into one projection.

Every measure is a built-in Spark expression over the document's own row, so
nothing is shuffled and no user function runs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Frequent function words of English, French, Spanish and German.
STOP_WORDS = [
    "the", "of", "and", "to", "in", "that", "is", "with", "for", "be", "have", "on",
    "de", "la", "le", "et", "les", "des", "un", "une", "que", "en", "dans", "pour",
    "el", "los", "las", "y", "del", "se", "con", "no", "por",
    "der", "die", "das", "und", "zu", "den", "ist", "von", "nicht", "mit",
]

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 3


class Rule(NamedTuple):
    """A measure must lie from ``least`` to ``most``; None sets no bound."""

    name: str
    measure: str
    least: float | None
    most: float | None


RULES = (
    Rule("length", "n_words", 50, None),
    Rule("repetition", "repeat_ratio", None, 0.5),
    Rule("word_length", "mean_word_chars", 2, 15),
    Rule("symbols", "symbol_ratio", None, 0.25),
    Rule("stop_words", "stop_ratio", 0.02, None),
    Rule("lines", "dup_line_ratio", None, 0.5),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, also inside its lambdas."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside windows of three whose words come twice or more in the text.

    Most texts repeat no window, which the distinct count of window hashes
    tells. In the others the hashes are sorted with their positions, so that
    equal ones are neighbours: n log n steps for the longest text."""
    hashes = _let(words, lambda w: F.transform(
        F.sequence(F.lit(0), F.size(w) - WINDOW), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)])))

    def repeated(s: Column) -> Column:
        def same(x: Column, i: Column) -> Column:
            return F.coalesce(F.get(s, i)["h"] == x["h"], F.lit(False))

        return F.filter(s, lambda x, i: same(x, i - 1) | same(x, i + 1))

    def covered(h: Column) -> Column:
        at = _let(F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("at")))), repeated)
        return F.size(F.array_distinct(F.flatten(F.transform(at, lambda x: F.array(*[x["at"] + k for k in range(WINDOW)])))))

    count = _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))
    return F.when(F.size(words) >= WINDOW, count).otherwise(0)


def _measures(text: Column, words: Column, lines: Column) -> dict[str, Column]:
    return {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")),
        "n_stop_words": F.size(F.filter(words, lambda x: x.isin(STOP_WORDS))),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _repeated_words(words),
    }


#: Ratios that rules refer to, over the counted measures.
RATIOS = {
    "repeat_ratio": "try_divide(n_repeat_words, n_words)",
    "mean_word_chars": "try_divide(word_chars, n_words)",
    "symbol_ratio": "try_divide(n_symbols, word_chars)",
    "stop_ratio": "try_divide(n_stop_words, n_words)",
    "dup_line_ratio": "try_divide(n_dup_lines, n_lines)",
}


def _broken(rule: Rule) -> Column:
    measure = F.expr(RATIOS.get(rule.measure, rule.measure))
    bounds = [measure < rule.least] if rule.least is not None else []
    bounds += [measure > rule.most] if rule.most is not None else []
    return F.coalesce(reduce(or_, bounds), F.lit(False))


def _judged(docs: DataFrame, carried: Sequence[str], rules: Sequence[Rule], text: str) -> DataFrame:
    """The columns ``carried`` as a struct of that name, the measures, ``failed_rules`` and ``kept``."""
    named = docs.select(F.struct(*[docs[c] for c in carried]).alias("carried"), F.coalesce(docs[text], F.lit("")).alias("text"))
    split = named.select("carried", "text", F.array_remove(F.split("text", SPACE), "").alias("words"),
                         F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    counted = split.select("carried", *[c.cast("long").alias(n) for n, c in _measures(*map(F.col, ("text", "words", "lines"))).items()])
    failed = F.array_compact(F.array(*[F.when(_broken(r), F.lit(r.name)) for r in rules]))
    return counted.withColumn("failed_rules", failed).withColumn("kept", F.size("failed_rules") == 0)


def judge(docs: DataFrame, rules: Sequence[Rule] = RULES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, the measures, ``failed_rules`` (names) and ``kept`` of every document.

    A null or empty text has no words and fails the length rule. A ratio over
    nothing is null and breaks no rule. Repeated rows each keep their row;
    other columns are ignored."""
    judged = _judged(docs, [key], rules, text)
    return judged.select(F.col("carried")[key].alias(key), *judged.columns[1:])


def drop_poor(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns as they are, that break no rule."""
    return _judged(docs, docs.columns, rules, text).where("kept").select("carried.*")
