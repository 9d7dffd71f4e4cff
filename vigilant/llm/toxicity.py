"""Toxicity scores from a weighted finite-state grammar over clauses.

Words are mapped to symbols: insult, threat, target, negation, reporting verb
or other. Small transducers read the symbols in both directions and mark an
insult or threat that has a target on either side in its clause, follows a
negation, or stands in reported speech. The marks decide how much the match
weighs: a threat counts little unless it is aimed at somebody, and a negated or
reported match counts half. A clause scores as much as its heaviest match, and
a text is judged by its heaviest clause and by all of its clauses together.

The lexicon starts from short word lists. Labelled texts add word stems that
occur in toxic texts far more often than in clean ones, weigh all entries, and
fit how much clauses count. At most ``SAMPLE`` labelled rows are
used, chosen by a hash of their id.

NULL counts as the empty text. Texts without a match, the empty text too, get
the score of the intercept, which is low.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilant.llm.common import mapped, ship_package, staged

SAMPLE = 20_000
STEM_LETTERS = (4, 5, 6)

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT, PAUSE, END = range(8)

# Short word lists in English, German, French and Spanish that start the lexicon.
WORDS = {
    INSULT: "idiot moron stupid dumb loser scum trash clown worthless pathetic disgusting imbecile"
            " idioten dumm dummkopf trottel abschaum wertlos idiote imbécile crétin débile"
            " idiota imbécil estúpido basura inútil",
    THREAT: "kill hurt destroy beat punch stab shoot töten schlagen umbringen tuer frapper"
            " matar golpear",
    TARGET: "you your he she they him her them du dich ihr euch tu toi vous ustedes",
    NEGATION: "not never nobody nicht nie kein jamais nunca",
    REPORT: "said says wrote called claimed quoted sagte schrieb écrit dijo escribió",
}
TOKEN = re.compile(r"[^\W\d_]+|[.,;:!?\n]")
# Marks that end a clause. Reported speech goes on after the first kind.
BREAKS = dict.fromkeys(",:", PAUSE) | dict.fromkeys(".;!?\n", END)

# Marks that the transducers put on an insult or threat.
NEGATED, REPORTED, AIMED = 1, 2, 4

Arcs = dict[tuple[int, int], tuple[int, int]]


def marker(opens: int, mark: int, reach: int, ends: tuple[int, ...] = (PAUSE, END)) -> Arcs:
    """A transducer that marks matches up to ``reach`` words after symbol ``opens``, unless one of ``ends`` comes between.

    Arcs lead from (state, symbol) to (next state, mark); state 0 is closed,
    a higher one counts the words still in reach.
    """
    arcs: Arcs = {}
    for state in range(reach + 1):
        for symbol in range(8):
            left = max(0, state - 1)
            if symbol == opens:
                left = reach
            elif symbol in ends:
                left = 0
            arcs[state, symbol] = (left, mark if state and symbol in (INSULT, THREAT) else 0)
    return arcs


def compose(first: Arcs, second: Arcs) -> Arcs:
    """One transducer that runs both and joins their marks."""
    width = 1 + max(state for state, _ in second)
    return {(a * width + b, symbol): (to_a * width + to_b, mark_a | mark_b)
            for (a, symbol), (to_a, mark_a) in first.items()
            for (b, other), (to_b, mark_b) in second.items() if symbol == other}


# The first machine reads a text forwards, the second backwards.
FORWARDS = compose(compose(marker(NEGATION, NEGATED, 3), marker(REPORT, REPORTED, 12, (END,))), marker(TARGET, AIMED, 6))
BACKWARDS = marker(TARGET, AIMED, 6)


def marks(machine: Arcs, symbols: list[int]) -> list[int]:
    """What the machine marks each symbol with."""
    state, found = 0, []
    for symbol in symbols:
        state, mark = machine[state, symbol]
        found.append(mark)
    return found


def force(symbol: int, marked: int) -> float:
    """How much of its word's weight a match has in its clause."""
    aimed = 1.0 if marked & AIMED else 0.9 if symbol == INSULT else 0.3
    return aimed * (0.5 if marked & (NEGATED | REPORTED) else 1.0)


@dataclass
class Lexicon:
    """Symbols of listed words, and weights of listed words and learned stems."""

    symbols: dict[str, int]
    weights: dict[str, float]

    def __post_init__(self):
        self.known: dict[str, tuple[int, float]] = {}

    def look_up(self, word: str) -> tuple[int, float]:
        entry = self.known.get(word)
        if entry is None:
            symbol = self.symbols.get(word, OTHER)
            weight = max(self.weights.get(stem, 0.0) for stem in stems(word))
            if symbol == OTHER and weight > 0:
                symbol = INSULT
            if len(self.known) >= 1 << 18:
                self.known.clear()
            entry = self.known[word] = (symbol, weight)
        return entry


def stems(word: str) -> list[str]:
    """The word itself and its beginnings; a beginning ends with a hyphen."""
    return [word, *(word[:n] + "-" for n in STEM_LETTERS if len(word) > n)]


def marked(text: str, lexicon: Lexicon) -> list[tuple[int, float, int]]:
    """Symbol, weight and marks of every word and break; nothing for a text without a weighty word."""
    look_up = lexicon.look_up
    read = [(BREAKS[t], 0.0) if t in BREAKS else look_up(t) for t in TOKEN.findall(text.lower())]
    if not any(weight > 0 for _, weight in read):
        return []
    symbols = [symbol for symbol, _ in read]
    after, before = marks(FORWARDS, symbols), marks(BACKWARDS, symbols[::-1])[::-1]
    return [(symbol, weight, a | b) for (symbol, weight), a, b in zip(read, after, before)]


def matches(text: str, lexicon: Lexicon) -> Counter[int]:
    """The weights of insults and threats, summed by their marks."""
    found: Counter[int] = Counter()
    for symbol, weight, marks_of_word in marked(text, lexicon):
        if symbol in (INSULT, THREAT):
            found[marks_of_word] += weight
    return found


def clauses(text: str, lexicon: Lexicon) -> list[float]:
    """The score of every clause with an insult or threat, in order."""
    scores = [0.0]
    for symbol, weight, marks_of_word in marked(text, lexicon):
        if symbol in (PAUSE, END):
            scores.append(0.0)
        elif symbol in (INSULT, THREAT) and weight > 0:
            scores[-1] = max(scores[-1], weight * force(symbol, marks_of_word))
    return [score for score in scores if score]


def features(scores: list[float]) -> list[float]:
    """What a text's score is made of: its heaviest clause, and all of its clauses."""
    return [1.0, math.log1p(max(scores, default=0.0)), math.log1p(sum(scores))]


@dataclass
class Model:
    lexicon: Lexicon
    weights: np.ndarray

    def score(self, text: str) -> float:
        return float(_sigmoid(np.array(features(clauses(text, self.lexicon))) @ self.weights))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "toxic", sample: int = SAMPLE) -> Model:
    """Learn the lexicon and the weights from labelled texts.

    ``labels`` holds the rows that may be learned from. Of more than ``sample``
    rows, about that many are taken.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).select(
        F.col(id_col).alias("_id"), (F.col(label_col) > 0).alias("toxic"))
    share = min(1.0, sample / max(1, known.count()))
    known = staged(known.where(F.pmod(F.xxhash64("_id"), F.lit(1 << 30)) < int(share * (1 << 30))),
                   "label-sample")
    texts = staged(docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"))
                   .join(known, "_id").select("text", "toxic"), "labelled-texts")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1)):
                words = {t for t in TOKEN.findall((text.as_py() or "").lower()) if t not in BREAKS}
                found[toxic.as_py()].update({"", *(s for w in words for s in stems(w))})
        names = [*(found[0].keys() | found[1].keys())]
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()), pa.array([found[0][n] for n in names], pa.int64()),
             pa.array([found[1][n] for n in names], pa.int64())], ["stem", "clean", "toxic"])

    counts = staged(texts.transform(mapped, count, "stem string, clean long, toxic long").groupBy("stem").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")), "stem-counts")
    symbols = {w: s for s, words in WORDS.items() for w in words.split()}
    total = counts.where("stem = ''").first()
    clean, toxic = (total["clean"], total["toxic"]) if total else (0, 0)
    if not clean or not toxic:  # nothing to tell apart: the word lists count alike
        weights = {w: 1.0 for w, s in symbols.items() if s in (INSULT, THREAT)}
        return Model(Lexicon(symbols, weights), np.array([-3.0, 4.0, 2.0]))

    # Candidates are stems whose excess in toxic texts is beyond what so many repeated stems
    # give by chance.
    beyond = 2 * math.log(counts.where("clean + toxic >= 4").count() + 1) + 1
    listed = [w for w, s in symbols.items() if s in (INSULT, THREAT)]
    candidates = {row["stem"]: row for row in counts.where(
        (_excess(F.col("toxic"), F.col("clean"), toxic, clean) > beyond)
        | F.col("stem").isin(listed)).where("stem <> ''").collect()}
    weights = {w: max(0.0, math.log(clean / toxic)) for w in listed}
    for stem in {*listed, *_covering(texts, candidates, listed)} & candidates.keys():
        row = candidates[stem]
        odds = math.log((row["toxic"] + 1) / (row["clean"] + 1) * clean / toxic)
        weights[stem] = max(0.0, odds)
    weights = {stem: w for stem, w in weights.items() if w > 1}
    lexicon = Lexicon(symbols, weights)

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            facts = [features(clauses(t.as_py() or "", lexicon)) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(facts, pa.list_(pa.float64())), batch.column(1)], ["facts", "toxic"])

    rows = texts.transform(mapped, described, "facts array<double>, toxic boolean").collect()  # bounded by `sample`
    rows.sort(key=lambda r: (r["toxic"], r["facts"]))
    return Model(lexicon, _regression(np.array([r["facts"] for r in rows]), np.array([r["toxic"] for r in rows], float)))


def _covering(texts: DataFrame, candidates: dict, listed: list[str]) -> list[str]:
    """Stems that together explain the toxic texts, each one texts that those before it don't.

    Words that are frequent in toxic texts only because one such text was
    copied many times explain nothing new, and are left out.
    """
    names = frozenset(candidates)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [sorted(names.intersection(s for w in set(TOKEN.findall((t.as_py() or "").lower()))
                                              for s in stems(w))) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(sets, pa.list_(pa.string()))], ["stems"])

    # At most the sample's toxic texts; equal sets are those of copies and count once.
    rows = texts.where("toxic").transform(mapped, found, "stems array<string>").distinct().collect()
    left = {i: row["stems"] for i, row in enumerate(rows)
            if not any(w in candidates and w in row["stems"] and candidates[w]["clean"] == 0 for w in listed)}
    chosen: list[str] = []
    while left:
        gain = Counter(stem for names in left.values() for stem in names)
        best = max(gain, key=lambda s: (gain[s] - 4 * candidates[s]["clean"], -len(s), s), default=None)
        if best is None or gain[best] < 3 + 4 * candidates[best]["clean"]:
            break
        chosen.append(best)
        left = {i: names for i, names in left.items() if best not in names}
    return chosen


def _excess(toxic: Column, clean: Column, all_toxic: int, all_clean: int) -> Column:
    """The log-likelihood ratio of a stem's counts if it is commoner in toxic texts, else 0."""
    share = all_toxic / (all_toxic + all_clean)
    part = lambda n, p: F.when(n > 0, n * F.log(n / ((toxic + clean) * p))).otherwise(0.0)
    return F.when(toxic / all_toxic > 4 * clean / all_clean,
                  2 * (part(toxic, share) + part(clean, 1 - share))).otherwise(0.0)


def _regression(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Logistic regression by Newton's method with a small ridge."""
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        p = _sigmoid(x @ weights)
        gradient = x.T @ (y - p) - ridge * weights
        curvature = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(x.shape[1])
        step = np.linalg.solve(curvature, gradient)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def scored(docs: DataFrame, model: Model, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with a toxicity score from 0 to 1 for every text."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: model.score(t or ""))

    return docs.withColumn(score_col, score(F.col(text_col)))
