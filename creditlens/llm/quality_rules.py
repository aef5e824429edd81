"""Quality rules as a table of thresholds, compiled into one projection.

Each rule bounds a ratio of two counts of the text. All counts and verdicts are
built-in expressions over one column, so a scan of the documents applies every
rule without a shuffle and without user functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANK = r"[ \t-\r]"
#: Characters that count as symbols.
SYMBOLS = "#*$%&|<>"
#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in a is for that with be this it by on as are was "
    "le la les de des du et un une en que qui est pour dans par "
    "der die das und ein eine ist nicht mit von den zu "
    "el los las y del al se por con para"
).split()

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_stop_words")


@dataclass(frozen=True)
class Rule:
    """Rejects a text if 100 * count / base is under `least` or over `most`."""

    count: str
    base: str
    least: float = 0
    most: float = float("inf")


#: The production thresholds, in per cent.
RULES = (
    Rule("word_chars", "n_words", 200, 1500),
    Rule("n_symbols", "n_words", most=20),
    Rule("n_stop_words", "n_words", least=4),
    Rule("n_dup_lines", "n_lines", most=30),
    Rule("n_repeat_words", "n_words", most=50),
)


def _repeated(words: Column) -> Column:
    """How many words lie in a run of three that the text has twice or more."""
    runs = F.transform(
        F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))),
        lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)))

    def covered(ordered: Column) -> Column:
        same = F.filter(ordered, lambda x, i: (x["run"] == F.get(ordered, i - 1)["run"]) | (x["run"] == F.get(ordered, i + 1)["run"]))
        return F.size(F.array_distinct(F.flatten(F.transform(same, lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2)))))

    def found(runs: Column) -> Column:
        placed = F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at")))
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0).otherwise(_with(F.sort_array(placed), covered))

    return _with(runs, found)


def _with(value: Column, use) -> Column:
    """`use(value)`, with the value worked out once."""
    return F.transform(F.array(value), use)[0]


def _counts(text: Column) -> Column:
    def of(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n", -1), lambda x: F.length(F.trim(F.translate(x, "\t\x0b\x0c\r", "    "))) > 0)
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
            _with(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeated(words).cast("long").alias("n_repeat_words"),
            F.size(lines).cast("long").alias("n_lines"),
            F.size(F.filter(words, lambda x: F.lower(x).isin(STOP_WORDS))).cast("long").alias("n_stop_words"))

    return _with(F.filter(F.split(text, f"{BLANK}+", -1), lambda x: x != ""), of)


def quality_verdicts(documents: DataFrame, rules: tuple[Rule, ...] = RULES, least_words: int = 50) -> DataFrame:
    """Adds counts and the rules' verdict to every document.

    Returns the columns of `documents` and n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, n_lines, n_stop_words, base_failed (under
    `least_words` words, or more than half of them repeated) and kept; columns of
    these names are replaced. Words are runs of characters other than blanks, tabs
    and line ends. A null or empty text has no words and fails. Rows are judged
    one by one, so repeated rows get equal verdicts.
    """

    def judged(n: Column) -> Column:
        base_failed = (n["n_words"] < least_words) | (100 * n["n_repeat_words"] > 50 * n["n_words"])
        kept = ~base_failed
        for rule in rules:
            count, base = n[rule.count] * 100, n[rule.base]
            kept = kept & (count >= base * rule.least)
            if rule.most < float("inf"):
                kept = kept & (count <= base * rule.most)
        return F.struct(*(n[x].alias(x) for x in COUNTS), base_failed.alias("base_failed"), kept.alias("kept"))

    verdict = _with(_counts(F.coalesce("text", F.lit(""))), judged)
    others = [F.col(f"`{x}`") for x in documents.columns if x not in (*COUNTS, "base_failed", "kept")]
    return documents.select(*others, F.inline(F.array(verdict)))
