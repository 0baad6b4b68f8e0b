"""Toxicity of texts by a weighted finite-state grammar over their clauses.

A first transducer turns words into symbols: insults and threats, each with a weight,
targets, negations and verbs of reported speech. It reads stems, so inflected and joined
words are found too. Small machines for negation, reported speech, targets and threats are
composed into one, which reads the symbols of each clause that holds an insult or threat:
an insult weighs more beside its target, less when negated or reported, and a threat
counts only with a target. The clauses' weights and the length of a text give its score.

Besides a short list of common insults, the stems are learned from labelled texts: those
that occur in far more clauses of toxic texts than of others. Clauses are counted once,
so copies of a text teach nothing new.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from math import exp, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkpulse.llm.workspace import staged

# Words of English, German, French and Spanish, by what they do in a clause.
INSULTS = """
    bastard clown disgusting filthy idiot idiots imbecile loser losers moron morons pathetic scum stupid trash vermin worthless
    abschaum arschloch dummkopf idioten schwachkopf trottel
    abruti connard crétin imbécile ordure salaud
    basura estúpido estúpida gilipollas idiota imbécil miserable
""".split()
THREATS = """
    beat destroy hurt kill murder shoot stab strangle
    erschießen ermorden töten umbringen verprügeln
    frapper massacrer tuer tuerai
    golpear mataré matar
""".split()
TARGETS = """
    you your yourself he him she her they them
    du dich dir dein deine euch ihn ihr
    tu toi vous ton ta lui eux
    tú ti usted ustedes vosotros él ella ellos
""".split()
NEGATIONS = """
    not no never nobody isn aren wasn don doesn didn won
    nicht kein keine keiner nie niemals
    ne pas jamais aucun
    nunca jamás ningún ninguna
""".split()
REPORTS = """
    said says say called calls claimed wrote quoted reported
    sagte sagt nannte schrieb berichtete
    dit disait écrit appelé
    dijo dice llamó escribió
""".split()

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT, END = ".itynr|"

TARGETED, NEGATED, REPORTED = 1.5, 0.25, 0.5  # what an insult's weight is multiplied by
USUAL_WEIGHT = 4.0  # of a listed word without evidence
_WORDS_AND_ENDS = re.compile(r"[^\W\d_]+|[.!?;:\n]")
_CLAUSE = re.compile(rf"[^{END}]*[{INSULT}{THREAT}][^{END}]*")
_SHORTEST_STEM = 3
_MOST_STEMS = 20_000
_SLICE = 1 << 18

# A machine maps a state and a symbol to its next state, what it multiplies a word's
# weight by, and the part of the usual weight that it adds.
Machine = Callable[[int, str], tuple[int, float, float]]


def _near(symbol: str, words: int, factor: float) -> Machine:
    """Multiplies insults within ``words`` words after ``symbol``."""

    def step(left: int, read: str) -> tuple[int, float, float]:
        if read == symbol:
            return words, 1.0, 0.0
        return max(left - 1, 0), factor if left and read == INSULT else 1.0, 0.0

    return step


def _reported(said: int, read: str) -> tuple[int, float, float]:
    """Weakens all that follows a verb of reported speech."""
    return int(said or read == REPORT), REPORTED if said else 1.0, 0.0


def _threat(left: int, read: str) -> tuple[int, float, float]:
    """Adds a weight where a target follows a threat within three words."""
    if read == THREAT:
        return 3, 1.0, 0.0
    return (0, 1.0, 1.0) if left and read == TARGET else (max(left - 1, 0), 1.0, 0.0)


def compose(machines: list[Machine]) -> list[dict[str, tuple[int, float, float]]]:
    """One machine that runs all ``machines`` side by side: for each of its states, its arcs by symbol."""
    states, arcs = {(0,) * len(machines): 0}, []
    for state in (queue := list(states)):
        arcs.append({})
        for symbol in (OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT):
            steps = [machine(part, symbol) for machine, part in zip(machines, state)]
            target = tuple(s[0] for s in steps)
            if target not in states:
                states[target] = len(states)
                queue.append(target)
            factor = float(np.prod([s[1] for s in steps]))
            arcs[-1][symbol] = states[target], factor, factor * sum(s[2] for s in steps)
    return arcs


GRAMMAR = compose([_near(NEGATION, 3, NEGATED), _near(TARGET, 4, TARGETED), _reported, _threat])


class Lexicon(dict):
    """Maps a word in small letters to its symbol; ``weights`` has those of insults.

    A stem ending in ``$`` is a whole word. The memo is emptied when it is large.
    """

    def __init__(self, stems: dict[str, float]) -> None:
        super().__init__()
        self.stems, self.weights = stems, {}
        self.fixed = {word: s for s, words in ((TARGET, TARGETS), (NEGATION, NEGATIONS), (REPORT, REPORTS), (THREAT, THREATS)) for word in words}
        self.fixed |= dict.fromkeys(".!?;:\n", END)

    def __missing__(self, word: str) -> str:
        if len(self) > 500_000:
            self.clear()
            self.weights.clear()
        marked = word + "$"
        stem = next((marked[:n] for n in range(len(marked), _SHORTEST_STEM - 1, -1) if marked[:n] in self.stems), None)
        if stem:
            self.weights[word] = self.stems[stem]
        symbol = INSULT if stem else self.fixed.get(word, OTHER)
        if len(word) <= 64:
            self[word] = symbol
        return symbol


def _slices(text: str) -> Iterator[str]:
    """Parts of a long text, cut at line ends or spaces where there are any."""
    at = 0
    while at < len(text):
        end = at + _SLICE
        if end < len(text):
            end = max(text.rfind("\n", at, end), text.rfind(" ", at, end)) + 1 or end
        yield text[at:end]
        at = end


def clause_weights(text: str, lexicon: Lexicon) -> tuple[float, int]:
    """The summed weight of all clauses of a text, and its number of words."""
    total, n_words = 0.0, 0
    for part in _slices(text.lower()):
        words = _WORDS_AND_ENDS.findall(part)
        symbols = "".join(map(lexicon.__getitem__, words))
        n_words += len(symbols) - symbols.count(END)
        for clause in _CLAUSE.finditer(symbols):
            state = 0
            for at in range(*clause.span()):
                symbol = symbols[at]
                state, factor, added = GRAMMAR[state][symbol]
                total += USUAL_WEIGHT * added
                if symbol == INSULT:
                    word = words[at]
                    if word not in lexicon.weights:
                        lexicon.__missing__(word)
                    total += factor * lexicon.weights[word]
    return total, n_words


@dataclass
class ToxicityModel:
    """Weights of insult stems, and how clause weights and length give a probability."""

    stems: dict[str, float] = field(default_factory=lambda: {f"{w}$": USUAL_WEIGHT for w in INSULTS})
    coefficients: tuple[float, ...] = (-3.0, 1.0, -0.01)

    def probability(self, weight: np.ndarray, words: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_features(weight, words) @ self.coefficients, -30, 30)))


def _features(weight: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(weight)), weight, words]).astype(float)


def _stem_counts(examples: DataFrame) -> DataFrame:
    """For each beginning of a word, the clauses of toxic and of other texts that have it."""
    clause = F.explode(F.split(F.lower("text"), r"[.!?;:\n]+")).alias("clause")
    # A clause that also stands in a text that is not toxic counts as such.
    clauses = examples.select("toxic", clause).groupBy("clause").agg(F.min("toxic").alias("toxic"))
    word = F.explode(F.array_distinct(F.regexp_extract_all("clause", F.lit(r"\p{L}+"), F.lit(0)))).alias("word")
    sums = [F.sum("toxic").alias("toxic"), F.sum("other").alias("other")]
    words = clauses.select(word, "toxic", (1 - F.col("toxic")).alias("other")).groupBy("word").agg(*sums)
    marked = F.concat("word", F.lit("$"))
    lengths = F.sequence(F.lit(_SHORTEST_STEM), F.least(F.length(marked), F.lit(32)))
    stems = F.when(F.length(marked) >= _SHORTEST_STEM, F.transform(lengths, lambda n: F.substring(marked, F.lit(1), n)))
    return words.select(F.explode(stems).alias("stem"), "toxic", "other").groupBy("stem").agg(*sums)


def _choose_stems(found: Iterable[tuple[str, int, int, float]], toxic: int, other: int) -> dict[str, float]:
    """Weights of the listed insults and of the stems with most evidence, none of which begins another."""
    listed = {f"{w}$" for w in INSULTS}
    counts = {stem: (a, b) for stem, a, b, _ in found}
    stems: dict[str, float] = {}
    beginnings: set[str] = set()
    for stem, a, b, evidence in sorted(found, key=lambda f: (-f[3], -len(f[0]), f[0])):
        parts = {stem[:n] for n in range(_SHORTEST_STEM, len(stem) + 1)}
        if evidence > 0 and stem not in beginnings and not any(p in stems for p in parts):
            stems[stem] = log((a + 0.5) / toxic * other / (b + 0.5))
            beginnings |= parts
    prior = 2 * other / toxic * exp(-USUAL_WEIGHT)
    for stem in listed - stems.keys():
        a, b = counts.get(stem, (0, 0))
        stems[stem] = max(log((a + 2) / toxic * other / (b + prior)), 0.0)
    return stems


def _calibrate(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0) -> tuple[float, ...]:
    """Logistic regression by Newton's method on scaled features."""
    scale = np.maximum(features.std(axis=0), 1e-9)
    scale[0] = 1.0
    x, weights = features / scale, np.zeros(features.shape[1])
    keep = np.diag([1e-6, *[ridge] * (len(weights) - 1)])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p) + 1e-9)) @ x + keep, x.T @ (labels - p) - keep @ weights)
        weights += step * min(1.0, 5.0 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-8:
            break
    return tuple(weights / scale)


def _weighed(rows: DataFrame, model: ToxicityModel, columns: str) -> DataFrame:
    """``rows`` with ``weight`` and ``words`` in place of the last column, ``text``."""
    stems = rows.sparkSession.sparkContext.broadcast(model.stems)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(stems.value)
        for batch in batches:
            found = [clause_weights(text.as_py() or "", lexicon) for text in batch.columns[-1]]
            weight, words = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(weight, pa.float64()), pa.array(words, pa.int64())], [*batch.schema.names[:-1], "weight", "words"]
            )

    return rows.mapInArrow(weigh, f"{columns}, weight double, words bigint")


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_examples: int = 20_000) -> ToxicityModel:
    """Learn stems and calibration from at most ``max_examples`` labelled texts.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Which examples are used depends only
    on their ids. A label given twice counts as toxic if either is; null labels and ids are
    left out. Without examples of both kinds the listed words keep their usual weights.
    """
    chosen = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    examples = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id").select("toxic", "text")
    examples = staged(examples, "toxicity-examples")
    if examples.select("toxic").distinct().count() < 2:
        return ToxicityModel()

    counts = staged(_stem_counts(examples), "toxicity-stems")
    whole = F.col("stem").endswith("$")
    toxic, other, n = counts.agg(F.sum(F.when(whole, F.col("toxic"))), F.sum(F.when(whole, F.col("other"))), F.count(F.lit(1))).first()
    if not toxic or not other:
        return ToxicityModel()
    share = toxic / (toxic + other)
    surprise = lambda seen, part: F.when(F.col(seen) > 0, F.col(seen) * F.log(F.col(seen) / ((F.col("toxic") + F.col("other")) * part))).otherwise(0.0)
    # Likelihood ratio; with n stems, chance alone seldom gives one above the limit.
    evidence = 2 * (surprise("toxic", share) + surprise("other", 1 - share)) - (2 * log(n) + 6)
    rated = counts.withColumn("evidence", F.when(F.col("toxic") > 3 * share * (F.col("toxic") + F.col("other")), evidence).otherwise(-1.0))
    listed = F.col("stem").isin([f"{w}$" for w in INSULTS])
    best = rated.where(F.col("evidence") > 0).orderBy(F.desc("evidence"), "stem").limit(_MOST_STEMS)
    found = {tuple(r) for r in best.unionByName(rated.where(listed)).collect()}
    model = ToxicityModel(_choose_stems(found, toxic, other))

    seen = _weighed(examples, model, "toxic int").toPandas()
    features, toxic = _features(seen.weight, seen.words), seen.toxic.to_numpy()
    model.coefficients = _calibrate(features, toxic)
    if model.coefficients[2] > 0:  # length may only count against chance finds, not make a text toxic
        model.coefficients = (*_calibrate(features[:, :2], toxic), 0.0)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str], text_col: str = "text") -> DataFrame:
    """The columns in ``keep`` as struct ``row``, and each text's ``score`` from 0 to 1.

    Only the text decides. A null text counts as empty and gets the score of a text without
    insults. Repeated rows get equal scores; an empty table gives no rows.
    """
    rows = docs.select(F.struct(*keep).alias("row"), F.col(text_col).alias("text"))
    weighed = _weighed(rows, model, f"row {rows.schema['row'].dataType.simpleString()}")
    intercept, per_weight, per_word = map(float, model.coefficients)
    logit = intercept + per_weight * F.col("weight") + per_word * F.col("words")
    return weighed.select("row", (1 / (1 + F.exp(-F.greatest(F.least(logit, F.lit(30.0)), F.lit(-30.0))))).alias("score"))
