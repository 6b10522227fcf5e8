"""Quality rules as voters: how far to trust each one is learned from the corpus.

Every rule looks at a few statistics of a text and votes good or bad, or abstains.
No rule decides alone. Expectation-maximisation over the votes of all documents
estimates how often each rule calls a good text bad and a bad text bad; from these
follows the probability that a document is good. A document that no rule votes
against always stays.

Only the counts of distinct vote patterns leave the cluster: at most three to the
power of the number of rules, whatever the corpus size.

Null texts have no words. Extra columns of the input do no harm, repeated rows each
get their own result, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from yieldlab.llm.storage import stored
from yieldlab.llm.words import LINES, SPACED, Texts, hash_word, mix, runs, split_words, windows

#: Very frequent words of English, German, French and Spanish prose.
FUNCTION_WORDS = (
    "the of and to in is that for with was are be on it as by this",
    "der die das und ist von den mit zu ein nicht für auf im dem",
    "le la les de des et du un une que qui dans est pour par",
    "el los las y en del se por con una su al lo como más",
)

STATISTICS = ("word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_lettered", "n_function_words",
              "n_marks", "n_upper", "n_letters")


def _flags(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


_SYMBOLS = _flags("#*$%&|<>")
_UPPER = _flags("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LETTER = _flags("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")
_MARK = np.array([33 <= b < 127 and not chr(b).isalnum() for b in range(256)])
_CONTINUES = np.array([128 <= b < 192 for b in range(256)])  # bytes of a character after its first


def _per_text(text: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(text, minlength=n).astype(np.int64)


def _measure(texts: Texts, function_words: np.ndarray) -> dict[str, np.ndarray]:
    """All statistics of each text, from its whole length."""
    n, data = len(texts.offsets) - 1, texts.data
    words = split_words(texts, SPACED, fold=False)
    text = words.text_of()
    in_word = SPACED[data] > 0
    lettered = np.concatenate(([0], np.cumsum(_LETTER[data] | (data >= 128))))

    lines = split_words(texts, LINES, fold=False)
    solid = np.concatenate(([0], np.cumsum(in_word)))
    real = solid[lines.ends] > solid[lines.starts]
    line_text = lines.text_of()[real]
    distinct = np.unique(mix(lines.hashes[real] + mix(line_text.astype(np.uint64))), return_index=True)[1]

    hashes, first = windows(words, 3)
    _, which, times = np.unique(mix(hashes + mix(text[first].astype(np.uint64))), return_inverse=True, return_counts=True)
    again = first[times[which] > 1]
    covered = np.zeros(len(text), bool)
    for k in range(3):
        covered[again + k] = True

    return {
        "n_words": np.diff(words.bounds),
        "word_chars": texts.counts(in_word & ~_CONTINUES[data]),
        "n_symbols": texts.counts(_SYMBOLS[data]),
        "n_dup_lines": _per_text(line_text, n) - _per_text(line_text[distinct], n),
        "n_repeat_words": _per_text(text[covered], n),
        "n_lines": _per_text(line_text, n),
        "n_lettered": _per_text(text[lettered[words.ends] > lettered[words.starts]], n),
        "n_function_words": _per_text(text[np.isin(words.hashes, function_words)], n),
        "n_marks": texts.counts(_MARK[data]),
        "n_upper": texts.counts(_UPPER[data]),
        "n_letters": texts.counts(_LETTER[data]),
    }


def text_statistics(docs: DataFrame, row: Column) -> DataFrame:
    """Counts of each text that the rules look at, beside ``row``: whatever names or carries the document."""
    docs = docs.select(row.alias("row"), "text")
    names = ("n_words", *STATISTICS)
    function_words = np.array([hash_word(form, fold=False) for group in FUNCTION_WORDS for w in group.split()
                               for form in (w, w.capitalize(), w.upper())], np.uint64)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, texts in runs(batch.column("text")):
                found = _measure(texts, function_words)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row")[start:end], *(pa.array(found[k]) for k in names)], ["row", *names])

    return docs.mapInArrow(measure, T.StructType([docs.schema["row"], *(T.StructField(k, T.LongType()) for k in names)]))


class Rule(NamedTuple):
    """Votes bad or good where the condition holds, and abstains in between."""

    name: str
    bad: Column
    good: Column


def default_rules() -> list[Rule]:
    """Rules on length, wording, repetition and layout."""
    share = lambda part, whole: F.try_divide(F.col(part), F.col(whole))
    high_is_bad = lambda name, value, good, bad: Rule(name, value > bad, value <= good)
    low_is_bad = lambda name, value, bad, good: Rule(name, value < bad, value >= good)
    length = share("word_chars", "n_words")
    return [
        low_is_bad("enough words", F.col("n_words"), 50, 100),
        Rule("usual word length", (length < 2.5) | (length > 12), length.between(3, 9)),
        high_is_bad("few symbols", share("n_symbols", "n_words"), 0.02, 0.1),
        high_is_bad("few repeated lines", share("n_dup_lines", "n_lines"), 0.1, 0.3),
        high_is_bad("few repeated phrases", share("n_repeat_words", "n_words"), 0.1, 0.3),
        low_is_bad("words have letters", share("n_lettered", "n_words"), 0.8, 0.95),
        low_is_bad("function words", share("n_function_words", "n_words"), 0.02, 0.08),
        high_is_bad("little punctuation", share("n_marks", "word_chars"), 0.06, 0.12),
        high_is_bad("few capitals", share("n_upper", "n_letters"), 0.15, 0.5),
    ]


class Trust(NamedTuple):
    """The share of good texts, and how often each rule votes against a good and a bad text."""

    good: float
    false_alarms: np.ndarray
    hits: np.ndarray


def estimate_trust(votes: np.ndarray, counts: np.ndarray, rounds: int = 60) -> Trust:
    """Expectation-maximisation over distinct vote patterns (-1 bad, 1 good, 0 none) and their counts.

    Each rule starts with weak beliefs worth a hundredth of the corpus: it votes
    against 2 % of good and half of bad texts. A rule never counts in favour of a text
    that it votes against.
    """
    trust = Trust(0.9, np.full(votes.shape[1], 0.02), np.full(votes.shape[1], 0.5))
    belief = max(counts.sum(), 1) / 100
    for _ in range(rounds if len(counts) else 0):
        good = 1 / (1 + np.exp(-log_odds(votes, trust)))
        rate = lambda weight, start: (((votes < 0).T @ weight + start * belief)
                                      / ((votes != 0).T @ weight + belief))
        alarms = rate(counts * good, 0.02).clip(0.001, 0.3)
        hits = np.maximum(rate(counts * (1 - good), 0.5).clip(0.01, 0.95), alarms)
        trust = Trust(float(np.clip(counts @ good / counts.sum(), 0.5, 0.99)), alarms, hits)
    return trust


def log_odds(votes: np.ndarray, trust: Trust) -> np.ndarray:
    """Of each vote pattern: the log odds that such a text is good."""
    return (np.log(trust.good / (1 - trust.good)) + (votes < 0) @ np.log(trust.false_alarms / trust.hits)
            + (votes > 0) @ np.log((1 - trust.false_alarms) / (1 - trust.hits)))


def _with_votes(statistics: DataFrame, rules: list[Rule]) -> DataFrame:
    return statistics.withColumns({name: F.when(rule.bad, -1).when(rule.good, 1).otherwise(0)
                                   for name, rule in zip(_vote_names(rules), rules)})


def _vote_names(rules: list[Rule]) -> list[str]:
    return [f"vote_{k}" for k in range(len(rules))]


def learn_trust(votes: DataFrame, rules: list[Rule]) -> Trust:
    """What the votes of all documents say about each rule."""
    patterns = votes.groupBy(*_vote_names(rules)).count().collect()
    patterns = np.array(patterns, np.float64).reshape(-1, len(rules) + 1)
    return estimate_trust(patterns[:, :-1], patterns[:, -1])


def _verdict(trust: Trust, rules: list[Rule]) -> tuple[Column, Column, Column]:
    """Whether a text fails outright, whether to keep it, and the probability that it is good."""
    against = np.log(trust.false_alarms / trust.hits)
    favour = np.log((1 - trust.false_alarms) / (1 - trust.hits))
    odds = F.lit(float(np.log(trust.good / (1 - trust.good))))
    for name, bad, good in zip(_vote_names(rules), against, favour):
        odds += F.when(F.col(name) < 0, float(bad)).when(F.col(name) > 0, float(good)).otherwise(0.0)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    probability = 1 / (1 + F.exp(-odds))
    return failed, ~failed & (probability >= 0.5), probability


def judge_quality(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """One row per document: its statistics, the probability that it is good, and whether to keep it.

    ``base_failed`` marks texts of under 50 words or with over half of their words in
    repeated phrases; these are never kept.
    """
    rules = rules or default_rules()
    votes = stored(_with_votes(text_statistics(docs, F.col("doc_id").cast("long")), rules), "votes")
    failed, kept, probability = _verdict(learn_trust(votes, rules), rules)
    return votes.select(F.col("row").alias("doc_id"), "n_words", *STATISTICS[:4], failed.alias("base_failed"),
                        kept.alias("kept"), probability.alias("good_probability"))


def keep_good(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """The rows of ``docs``, with all their columns, that :func:`judge_quality` would keep.

    Texts are read twice instead of being shuffled to meet their verdicts.
    """
    rules = rules or default_rules()
    trust = learn_trust(_with_votes(text_statistics(docs, F.lit(0)), rules), rules)
    votes = _with_votes(text_statistics(docs, F.struct("*")), rules)
    return votes.where(_verdict(trust, rules)[1]).select("row.*")
