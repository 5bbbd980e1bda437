"""Quality filtering by a decision list over text statistics, in built-in expressions only.

Words are the runs between ASCII white space. Two fixed rules reject texts that are too short or mostly
repeat themselves. Further rules are learnt from labelled documents, and each verdict names its rule.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat_ws,
    get,
    least,
    length,
    lit,
    pmod,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from feedloom.llm import decision_lists
from feedloom.llm.batches import sanitized_text, with_struct_fields
from feedloom.llm.decision_lists import Condition, Rule
from feedloom.operators import skew
from feedloom.workspace import materialize

BASE_RULES = (
    Rule((Condition("n_words", False, 49),)),
    Rule((Condition("repeat_share", True, 0.5),)),
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper",
    "n_non_letters",
)
RATIO_COLUMNS = {
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "upper_share": ("n_upper", "word_chars"),
    "non_letter_share": ("n_non_letters", "word_chars"),
}
# A word counts as repeated if it lies in a run of this many words that the text holds twice or more.
WINDOW_WORDS = 3

_WHITESPACE_CHARS = r"\x20\x09-\x0D"


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the :data:`COUNTS` of each whole text and their :data:`RATIOS`. All are 0 for a text without words.

    ``word_chars`` are the code points in words, ``n_symbols`` those of ``#*$%&|<>``, ``n_lines`` the lines that
    hold a word, and ``n_dup_lines`` those among them that equal an earlier one.
    """
    counted = with_struct_fields(docs, _let(sanitized_text(), _counts), COUNT_COLUMNS)
    ratios = {
        name: coalesce(try_divide(*parts), lit(0.0))
        for name, parts in RATIO_COLUMNS.items()
    }
    return counted.drop(*ratios).withColumns(ratios)


def learn_rules(statistics: DataFrame, labels: DataFrame) -> list[Rule]:
    """Rules for the bad documents that the base rules let pass, from all ``labels`` (doc_id, quality; 0 is bad).

    Labels with a null are ignored, and of several for one id the lowest holds. Repeated rows count once.
    Without bad examples there are no rules.
    """
    features = ["n_words", *RATIO_COLUMNS]
    verdicts = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    passing = statistics.select("doc_id", *features).filter(
        decision_lists.first_match(BASE_RULES).isNull()
    )
    roles = {
        "target": col("quality") == 0,
        "held_out": pmod(xxhash64("doc_id"), lit(3)) == 0,
    }
    examples = skew.lookup_join(passing.distinct(), verdicts, ["doc_id"]).withColumns(
        roles
    )
    return decision_lists.learn_decision_list(
        materialize(examples.hint("rebalance"), "examples"), features
    )


def apply_rules(statistics: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``base_failed``, ``rejected_by`` (the first base or learnt rule that holds, if any) and ``kept``."""
    rejected_by = decision_lists.first_match([*BASE_RULES, *rules])
    verdicts = {
        "base_failed": decision_lists.first_match(BASE_RULES).isNotNull(),
        "kept": rejected_by.isNull(),
        "rejected_by": rejected_by,
    }
    return statistics.drop(*verdicts).withColumns(verdicts)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once. Named in a lambda, it would be computed for every element."""
    return transform(array(value), lambda bound: use(bound))[0]


def _counts(text: Column) -> Column:
    def characters_in(members: str) -> Column:
        return length(text) - length(regexp_replace(text, f"[{members}]+", ""))

    def count(words: Column, lines: Column) -> Column:
        counts = (
            size(words),
            length(concat_ws("", words)),
            characters_in("#*$%&|<>"),
            size(lines) - size(array_distinct(lines)),
            _repeated_words(words),
            size(lines),
            characters_in(r"\p{Lu}"),
            characters_in(rf"^\p{{L}}{_WHITESPACE_CHARS}"),
        )
        return struct(
            *(
                value.cast("bigint").alias(name)
                for name, value in zip(COUNT_COLUMNS, counts, strict=True)
            )
        )

    all_words = array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")
    all_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
    )
    return _let(
        all_words, lambda words: _let(all_lines, lambda lines: count(words, lines))
    )


def _repeated_words(words: Column) -> Column:
    """The words in repeated windows, in O(n log n).

    Sorting numbers that hold a window's hash above its position finds the few windows that may be repeated.
    Only those are spelt out and sorted again, which makes the count exact.
    """

    def hashed(start: Column) -> Column:
        window = [words[start + step] for step in range(WINDOW_WORDS)]
        return shiftleft(F.hash(*window).cast("bigint"), 32) + start

    def spelt(key: Column) -> Column:
        start = key.bitwiseAND(0x7FFFFFFF).cast("int")
        window = [words[start + step] for step in range(WINDOW_WORDS)]
        return struct(concat_ws(" ", *window).alias("window"), start.alias("start"))

    def covered(starts: Column) -> Column:
        new = transform(
            starts,
            lambda start, at: least(start - get(starts, at - 1), lit(WINDOW_WORDS)),
        )
        return aggregate(new, lit(0), lambda total, more: total + more)

    keys = transform(sequence(lit(0), size(words) - WINDOW_WORDS), hashed)
    suspects = transform(
        _filter_duplicates_by_key(keys, lambda key: shiftright(key, 32)), spelt
    )
    repeated = _filter_duplicates_by_key(suspects, lambda suspect: suspect["window"])
    return when(
        size(words) > WINDOW_WORDS, _let(sort_array(repeated["start"]), covered)
    ).otherwise(0)


def _filter_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """The items that share their ``key``, which must lead their order, with another one."""

    def beside_an_equal(ordered: Column) -> Column:
        def has_twin(item: Column, at: Column) -> Column:
            return (key(item) == key(get(ordered, at - 1))) | (
                key(item) == key(get(ordered, at + 1))
            )

        return F.filter(ordered, has_twin)

    return _let(sort_array(items), beside_an_equal)
