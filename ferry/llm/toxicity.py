"""Toxicity of documents by a support vector machine over a subsequence string kernel.

Two words are alike when they share subsequences of four characters (word ends
count as characters), each counted less the further it is stretched.  An insult with characters put into
it, or with gaps between its letters, therefore stays close to the insult.

The machine learns words: every word of a labelled text is an example of the
text's label, so words that occur in toxic texts only end up on the toxic side,
together with the words that resemble them.  Kernel values against a fixed
number of landmark words (Nyström) stand for a word while the machine is
trained.  As they are sums over subsequences, the trained machine folds into one
weight per subsequence, and scoring a word needs no landmark.

A text is as toxic as its most toxic word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CLASSES = 40  # word ends and a-z have a class of their own, other characters share the rest
LENGTH = 4  # characters of a subsequence
SPAN = 7  # it stretches over this many characters at most
DECAY = 0.5
STEPS = list(combinations(range(1, SPAN), LENGTH - 1))
CACHE = 500_000  # words whose scores a task remembers
CHUNK = 2_000  # words compared with the landmarks at once


def plain_words(text: str | None) -> set[str]:
    """The different words of a text in lower case; single letters in a row make one word."""
    words = (text or "").lower().split()
    found = set(words)
    if any(len(word) == 1 for word in found):
        run = ""
        for word in [*words, "  "]:
            if len(word) == 1:
                run += word
            elif run:
                found.add(run)
                run = ""
    return found


def codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Character classes of all words in a row, and the word each belongs to.

    Only letters and digits count: marks put between letters leave no trace.
    """
    letters = [word if word.isalnum() else "".join(filter(str.isalnum, word)) for word in words]
    points = np.frombuffer(f" {'  '.join(letters)} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    classes = np.where((points >= 97) & (points <= 122), points - 96, 27 + points % (CLASSES - 27))
    classes[points == 32] = 0
    return classes.astype(np.int64), np.repeat(np.arange(len(words)), [len(word) + 2 for word in letters])


def subsequences(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Word and number of every subsequence, with its weight, one stretch after the other."""
    classes, word = codes(words)
    for steps in STEPS:
        inside = np.flatnonzero(word[: -steps[-1]] == word[steps[-1] :])
        number = classes[inside]
        for step in steps:
            number = number * CLASSES + classes[inside + step]
        yield word[inside], number, DECAY ** (steps[-1] - LENGTH + 1)


def norms(words: list[str]) -> np.ndarray:
    """A length for each word that keeps long words from resembling everything."""
    squares = np.ones(len(words))
    for word, _, weight in subsequences(words):
        squares += weight**2 * np.bincount(word, minlength=len(words))
    return np.sqrt(squares)


class Landmarks:
    """Words that all others are compared with."""

    def __init__(self, words: list[str]) -> None:
        self.words = words
        found = [number for _, number, _ in subsequences(words)]
        self.numbers = np.unique(np.concatenate(found))
        self.places = np.full(CLASSES**LENGTH, len(self.numbers), np.int32)
        self.places[self.numbers] = np.arange(len(self.numbers))
        self.weights = np.zeros((len(self.numbers) + 1, len(words)))  # the last row is for all others
        for word, number, weight in subsequences(words):
            np.add.at(self.weights, (self.places[number], word), weight)
        self.weights /= norms(words)

    def kernel(self, words: list[str]) -> np.ndarray:
        """Kernel value of every word with every landmark."""
        sums = np.zeros((len(words), len(self.words)))
        for word, number, weight in subsequences(words):
            place = self.places[number]
            known = np.flatnonzero(place < len(self.numbers))
            if len(known):
                word, place = word[known], place[known]
                begins = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
                sums[word[begins]] += weight * np.add.reduceat(self.weights[place], begins)
        return sums / norms(words)[:, None]

    def folded(self, factors: np.ndarray) -> np.ndarray:
        """One weight per subsequence that sums the kernel values times ``factors``."""
        weights = np.zeros(CLASSES**LENGTH, np.float32)
        weights[self.numbers] = self.weights[:-1] @ factors
        return weights


def support_vector_machine(
    examples: np.ndarray, labels: np.ndarray, importance: np.ndarray, penalty: float = 1.0
) -> np.ndarray:
    """Weights, the last one for a constant, that minimise the squared hinge loss.

    Newton steps: solve for the examples inside the margin until these stay the same.
    """
    rows = np.c_[examples, np.ones(len(examples))]
    weights, inside = np.zeros(rows.shape[1]), np.ones(len(rows), bool)
    for _ in range(50):
        part = rows[inside] * importance[inside, None]
        gram = part.T @ rows[inside] + penalty * np.eye(rows.shape[1])
        weights = np.linalg.solve(gram, part.T @ labels[inside])
        now = labels * (rows @ weights) < 1
        if (now == inside).all():
            break
        inside = now
    return weights


@dataclass
class ToxicityModel:
    """One weight per subsequence, a constant, and the curve from margins to probabilities."""

    weights: np.ndarray
    constant: float
    slope: float = 1.0
    shift: float = 0.0

    def margins(self, words: list[str]) -> np.ndarray:
        sums = np.zeros(len(words))
        for word, number, weight in subsequences(words):
            sums += weight * np.bincount(word, self.weights[number], minlength=len(words))
        return sums / norms(words) + self.constant

    def scores(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.shift, -30, 30)))


def text_margins(model: ToxicityModel, texts: Iterator[str | None], known: dict[str, float]) -> np.ndarray:
    """The margin of the most toxic word of each text; -1 for texts without words."""
    own = [plain_words(text) for text in texts]
    new = list(set().union(*own).difference(known))
    for at in range(0, len(new), 50_000):
        part = new[at : at + 50_000]
        known.update(zip(part, model.margins(part).tolist()))
    return np.array([max(map(known.__getitem__, words), default=-1.0) for words in own])


def probability_curve(margins: np.ndarray, labels: np.ndarray, importance: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve that fits the labels best (Newton steps)."""
    rows = np.c_[margins, np.ones(len(margins))]
    curve = np.array([1.0, 0.0])
    for _ in range(100):
        chance = 1 / (1 + np.exp(-np.clip(rows @ curve, -30, 30)))
        slope = rows.T @ (importance * (chance - labels)) + 1e-3 * curve
        bend = (rows * (importance * chance * (1 - chance))[:, None]).T @ rows + 1e-3 * np.eye(2)
        step = np.linalg.solve(bend, slope)
        curve -= step * min(1.0, 5 / (np.abs(step).max() + 1e-9))
        if np.abs(step).max() < 1e-6:
            break
    return float(max(curve[0], 1e-3)), float(curve[1])


def fit(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    max_texts: int = 8_000,
    max_words: int = 20_000,
    landmarks: int = 240,
) -> ToxicityModel:
    """Learn from the documents that ``labels`` marks 1 (toxic) or 0; other marks are left out.

    At most ``max_texts`` documents are used, up to half of them toxic, and of
    their words at most ``max_words`` for each label.  Both are chosen by hash
    and frequency, so equal input gives an equal model.  Words are counted on
    Spark; the driver sees only the chosen words and one margin per chosen
    document.  Without documents of both labels every score is the one label
    there is, or 0 if there is none.
    """
    marked = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
    marked = marked.where("key IS NOT NULL AND label IN (0, 1)")
    sizes = {r["label"]: r["count"] for r in marked.groupBy("label").count().collect()}
    shares = {value: max(1.0, size / (max_texts // 2)) for value, size in sizes.items()}
    ids = [
        marked.where(F.col("label") == value).orderBy(F.xxhash64("key"), "key").limit(max_texts // 2)
        for value in (0, 1)
    ]
    texts = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    # The side has max_texts rows at most.
    chosen = texts.join(F.broadcast(ids[0].unionByName(ids[1])), "key").select("label", "text").persist()

    @F.pandas_udf("array<string>")
    def words_of(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted(plain_words(one)) for one in texts])

    counted = (
        chosen.select("label", F.explode(words_of("text")).alias("word"))
        .groupBy("word")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
        .persist()
    )
    sides = {}
    for side, value in (("toxic", 1), ("clean", 0)):
        own = counted.where(F.col(side) > 0)
        part = own.orderBy(F.desc(side), F.xxhash64("word"), "word").limit(max_words).toPandas()
        if not len(part):
            continue
        # The rarest words kept stand in for the rarer ones that were left out.
        rare = part[side] == part[side].min()
        missing = own.agg(F.sum(side)).first()[0] - part[side].sum()
        part["importance"] = part[side] * np.where(rare, 1 + missing / part.loc[rare, side].sum(), 1.0)
        part["importance"] *= shares[value]
        sides[side] = part.assign(label=2.0 * value - 1)
    if len(sides) < 2:
        return ToxicityModel(np.zeros(CLASSES**LENGTH, np.float32), 0.0, 0.0, 30.0 if "toxic" in sides else -30.0)
    words = pd.concat(sides.values(), ignore_index=True)
    gain = sides["toxic"]["toxic"] - 2 * sides["toxic"]["clean"]
    half = landmarks // 2
    marks = [*sides["toxic"]["word"][gain.nlargest(half).index], *sides["clean"]["word"].head(half)]
    compared = Landmarks(list(dict.fromkeys(marks)))
    spelled = words["word"].tolist()
    values, vectors = np.linalg.eigh(compared.kernel(compared.words))
    kept = values > 1e-6 * values.max()
    whiten = vectors[:, kept] / np.sqrt(values[kept])
    examples = np.concatenate(
        [compared.kernel(spelled[at : at + CHUNK]) @ whiten for at in range(0, len(spelled), CHUNK)]
    )
    machine = support_vector_machine(examples, words["label"].to_numpy(), words["importance"].to_numpy())
    model = ToxicityModel(compared.folded(whiten @ machine[:-1]), float(machine[-1]))

    judged = with_toxicity(chosen, model).select("label", "toxicity").toPandas()
    counted.unpersist()
    chosen.unpersist()
    margins = np.log(judged["toxicity"]) - np.log1p(-judged["toxicity"])
    model.slope, model.shift = probability_curve(
        margins.to_numpy(), judged["label"].to_numpy(), judged["label"].map(shares).to_numpy()
    )
    return model


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``toxicity``, the probability that a text is labelled toxic, from 0 to 1.

    Null texts are empty; texts without words get a low score.  Only the text
    counts.  An earlier column of that name is replaced, all others stay.
    """

    @F.pandas_udf("double")
    def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, float] = {}
        for texts in batches:
            yield pd.Series(model.scores(text_margins(model, texts, known)))
            if len(known) > CACHE:
                known.clear()

    return docs.withColumn("toxicity", toxicity.asNondeterministic()(F.col(text).cast("string")))
