"""Quality rules as a ledger of failure bits, on which policies are applied afterwards.

Every rule is evaluated once for each document. The ledger holds the measurements and one
bit for each failed rule. A policy is a set of bits with a number of failures it accepts, so that policies can be
changed, versioned and compared without reading the texts again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfeed.llm.corpus import unused, without

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_letters")

# A document fails a rule if the condition holds. The place in this list is the rule's bit: only append.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "n_dup_lines >= 3 and 2 * n_dup_lines > n_lines",
    "long_words": "word_chars > 30 * n_words",
    "capitals": "n_letters >= 50 and 10 * n_capitals > 6 * n_letters",
}


@dataclass(frozen=True)
class Policy:
    """Rules that count, and how many of them a document may fail."""

    rules: tuple[str, ...]
    allowed: int = 0

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(r) for r in self.rules)

    def accepts(self, failures: Column) -> Column:
        return F.bit_count(failures.bitwiseAND(F.lit(self.mask))) <= self.allowed


# Versions stay, so that an older corpus can be made again.
POLICIES = {
    "length_and_repetition": Policy(("few_words", "repeated_words")),
    "standard": Policy(("few_words", "repeated_words", "symbols", "repeated_lines", "long_words", "capitals")),
}


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, even where ``use`` needs it for each element of an array."""
    return F.transform(F.array(value), use)[0]


def _count(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more."""
    hashes = F.transform(words, lambda w, i: F.struct(F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i")))

    def repeated(ordered: Column) -> Column:
        def alike(x: Column, i: Column) -> Column:
            return (F.get(ordered, i + 1)["h"] == x["h"]) | (F.when(i > 0, F.get(ordered, i - 1)["h"]) == x["h"])

        places = F.transform(F.filter(ordered, lambda x, i: F.coalesce(alike(x, i), F.lit(False))), lambda x: x["i"])
        # Each window adds the words that the window before it doesn't cover.
        return F.aggregate(
            F.sort_array(places), F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
            lambda s, i: F.struct((s["n"] + F.least(F.lit(3), i - s["last"])).alias("n"), i.alias("last")),
            lambda s: s["n"],
        )

    return F.when(F.size(words) < 3, F.lit(0)).otherwise(
        _bound(F.sort_array(F.slice(hashes, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))), repeated)
    )


def rule_ledger(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add the measurements (``MEASURES``, long) and ``failures`` (long, one bit a rule) to each document.

    Words are separated by white space, lines by line feeds. A null text has no words. Columns
    of ``docs`` with these names give way. Works in place, by SQL expressions only.
    """
    rest = without(docs, *[m for m in (*MEASURES, "failures") if m != text_column])
    text = F.coalesce(F.col(text_column), F.lit(""))

    def measure(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.trim(line, F.lit(SPACES))) > 0)
        letters = F.length(text) - F.length(F.regexp_replace(text, r"\p{L}+", ""))
        values = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": _count(text, SYMBOLS),
            "n_repeat_words": _repeated_words(words),
            "n_capitals": F.length(text) - F.length(F.regexp_replace(text, r"\p{Lu}+", "")),
            "n_letters": letters,
        }
        counted = _bound(lines, lambda x: F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")))
        return F.struct(counted.alias("lines"), *[v.cast("long").alias(k) for k, v in values.items()])

    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    # A generator of one row: its output is computed once, however often later expressions use it.
    m = unused(rest, "_m")
    measured = rest.select(*[F.col(f"`{c}`") for c in rest.columns], F.explode(F.array(_bound(words, measure))).alias(m))
    columns = [F.col(m)["lines"][x].cast("long").alias(x) if x in ("n_lines", "n_dup_lines") else F.col(m)[x].alias(x) for x in MEASURES]
    failures = " + ".join(f"case when {rule} then {1 << i}L else 0L end" for i, rule in enumerate(RULES.values()))
    return measured.select(*[F.col(f"`{c}`") for c in rest.columns], *columns).withColumn("failures", F.expr(failures))


def keep_good(docs: DataFrame, policy: Policy = POLICIES["standard"], text_column: str = "text") -> DataFrame:
    """The documents that a policy accepts, with their columns."""
    ledger = rule_ledger(docs.select(F.struct("*").alias("_docs"), F.col(text_column).alias("_text")), "_text")
    return ledger.where(policy.accepts(F.col("failures"))).select("_docs.*")


def ablations(ledger: DataFrame, policy: Policy) -> DataFrame:
    """What each rule does to a policy: per rule, documents that fail it, and those rejected for it alone.

    One pass over the ledger's bits; the texts are not read.
    """
    failed = F.col("failures").bitwiseAND(F.lit(policy.mask))
    over = F.bit_count(failed) - policy.allowed
    bits = [(r, 1 << list(RULES).index(r)) for r in policy.rules]
    sums = [F.struct(
        F.lit(r).alias("rule"), F.count_if(failed.bitwiseAND(F.lit(b)) != 0).alias("failed"),
        F.count_if((failed.bitwiseAND(F.lit(b)) != 0) & (over == 1)).alias("kept_without"),
    ) for r, b in bits]
    return ledger.agg(F.array(*sums).alias("r")).select(F.inline("r"))
