"""Quality classifier for graded ratings: ordinal regression on hashed text.

All grades share one weight per hashed text feature; ordered thresholds on the
weighted sum tell the grades apart (a cumulative-link model).  It is fitted on a
bounded sample of rated documents and then scores every document where it lies.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import Workspace

FEATURES = 1 << 18
WORD = re.compile(r"\w+")
BEGINNINGS = (4, 5, 6)
#: A feature is telling if it is in this many texts, and their mean grade this many standard errors from the mean of all.
LEAST_TEXTS, LEAST_SCORE = 5, 4.0
#: Kinds of bytes whose share of a text is a feature: capitals, digits, signs, exclamation marks.
KINDS = np.zeros(256, dtype=np.uint8)
for _kind, _bytes in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&|<>@^~=+_{}[]\\", b"!"), 1):
    KINDS[list(_bytes)] = _kind


def text_features(text: str | None) -> np.ndarray:
    """Distinct hashed features of a whole text: its words in lower case, their beginnings, and steps of its style measures.

    Beginnings of words make inflected forms of a telling word count as one.
    A NULL text has the features of an empty one.
    """
    text = text or ""
    found = WORD.findall(text.lower())
    words = set(found)
    # A space cannot occur in a word, so beginnings and steps have features of their own.
    hashed = [xxhash.xxh3_64_intdigest(w) for n in BEGINNINGS for w in {w[:n] + " " for w in words if len(w) > n}]
    hashed.extend(map(xxhash.xxh3_64_intdigest, words))
    share = np.bincount(KINDS[np.frombuffer(text.encode(), dtype=np.uint8)], minlength=5)[1:5] / max(1, len(text))
    doubled = sum(map(str.__eq__, found, found[1:])) / max(1, len(found))
    steps = np.ceil(np.log2(1 + 200 * np.append(share, doubled))).astype(int).tolist()
    hashed.extend(xxhash.xxh3_64_intdigest(f"{kind} {step}") for kind, step in enumerate(steps))
    return np.unique(np.array(hashed, dtype=np.uint64) % FEATURES).astype(np.int32)


@dataclass
class OrdinalModel:
    """Weights of the features and the ascending thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, score: np.ndarray) -> np.ndarray:
        """Probability of a grade above each threshold, a column for each."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - score[:, None], -50, 50)))


def _telling(row: np.ndarray, used: np.ndarray, grades: np.ndarray, least_texts: int, least_score: float) -> np.ndarray:
    """Features in at least ``least_texts`` texts whose mean grade is that many standard errors from the mean of all."""
    count = np.bincount(used, minlength=FEATURES)
    excess = np.bincount(used, weights=(grades - grades.mean())[row], minlength=FEATURES)
    return (count >= least_texts) & (np.abs(excess) > least_score * (grades.std() + 1e-12) * np.sqrt(count))


def fit_ordinal(features: list[np.ndarray], grades: np.ndarray, n_grades: int, steps: int = 300, sparsity: float = 2e-4,
                least_texts: int = LEAST_TEXTS, least_score: float = LEAST_SCORE) -> OrdinalModel:
    """Maximise the likelihood of ``grades`` by accelerated gradient steps that also pull each weight towards zero.

    Features that say nothing about the grade are left out first, so that the many
    ordinary words of a long text do not drown a telling one.  Each weight moves
    at a pace that its own frequency allows.  Without rows, all weights are 0.
    """
    weights, cuts = np.zeros(FEATURES), np.linspace(-1.0, 0.0, n_grades - 1)
    if not len(features):
        return OrdinalModel(weights, cuts)
    n, at = len(features), np.arange(len(features))
    used, row = np.concatenate(features), np.repeat(at, [len(f) for f in features])
    telling = _telling(row, used, grades, least_texts, least_score)[used]
    row, (names, used) = row[telling], np.unique(used[telling], return_inverse=True)
    crowd = np.bincount(row, minlength=n) + 2.0
    # Curvature bounds: a logistic term bends by at most a quarter, shared among the features of its text.
    pace = 4 * n / np.concatenate([np.bincount(used, weights=crowd[row], minlength=len(names)), np.full(n_grades - 1, crowd.sum())])
    now = ahead = np.concatenate([np.zeros(len(names)), cuts])
    momentum = 1.0
    edge = np.full((n, 1), np.inf)
    for _ in range(steps):
        score = np.bincount(row, weights=ahead[:len(names)][used], minlength=n)
        ends = np.concatenate([-edge, ahead[None, len(names):] - score[:, None], edge], axis=1)
        below = 1 / (1 + np.exp(-np.clip(ends, -40, 40)))
        upper, lower = below[at, grades + 1], below[at, grades]
        # Slopes of log(upper - lower) at the two thresholds around each grade.
        share = np.maximum(upper - lower, 1e-12)
        rise, fall = upper * (1 - upper) / share, lower * (1 - lower) / share
        to_weights = np.bincount(used, weights=(rise - fall)[row], minlength=len(names))
        to_cuts = [fall[grades == k + 1].sum() - rise[grades == k].sum() for k in range(n_grades - 1)]
        after = ahead - pace * np.concatenate([to_weights, to_cuts]) / n
        pull = pace[:len(names)] * sparsity
        after[:len(names)] = np.sign(after[:len(names)]) * np.maximum(np.abs(after[:len(names)]) - pull, 0)
        after[len(names):] = np.maximum.accumulate(after[len(names):] + 1e-6 * np.arange(n_grades - 1))
        faster = (1 + np.sqrt(1 + 4 * momentum ** 2)) / 2
        ahead, now, momentum = after + (momentum - 1) / faster * (after - now), after, faster
        ahead[len(names):] = np.maximum.accumulate(ahead[len(names):] + 1e-6 * np.arange(n_grades - 1))
    weights[names] = now[:len(names)]
    return OrdinalModel(weights, now[len(names):])


def _featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch["grade"], pa.array([text_features(t) for t in batch["text"].to_pylist()], pa.list_(pa.int32()))],
                                         ["grade", "features"])


def _pick(names) -> Callable:
    """Leaves only the given features of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.zeros(FEATURES, dtype=bool)
        wanted[names.value] = True
        for batch in batches:
            lists = [f[wanted[f]] for f in (row.values.to_numpy() for row in batch["features"])]
            yield pa.RecordBatch.from_arrays([batch["grade"], pa.array(lists, pa.list_(pa.int32()))], ["grade", "features"])
    return run


def train_classifier(documents: DataFrame, ratings: DataFrame, n_grades: int, sample_rows: int = 20_000) -> OrdinalModel:
    """Fit on at most ``sample_rows`` rated documents, chosen by a hash of their id.

    ``ratings`` has ``doc_id`` and ``grade`` from 0 to ``n_grades - 1``; rows with a NULL are ignored.
    The sample is small by its bound, so it is sent to where the documents lie.  Texts and grades
    are counted for each feature there, and only the telling features of the rated texts come back.
    """
    spark = documents.sparkSession
    sample = ratings.where("doc_id IS NOT NULL AND grade IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    rated = documents.select("doc_id", "text").join(F.broadcast(sample.select("doc_id", F.col("grade").cast("int").alias("grade"))), "doc_id")
    texts = Workspace(spark).store(rated.select("grade", "text").mapInArrow(_featurize, "grade int, features array<int>"), "rated")
    whole = texts.agg(F.avg("grade").alias("mean"), F.stddev_pop("grade").alias("spread"))
    counted = texts.select("grade", F.explode("features").alias("feature")).groupBy("feature").agg(F.count(F.lit(1)).alias("n"), F.sum("grade").alias("total"))
    # Slightly wider than the rule of the fit, which decides in the end.
    far = F.abs(F.col("total") - F.col("n") * F.col("mean")) > LEAST_SCORE * 0.999 * F.col("spread") * F.sqrt("n")
    found = counted.where(F.col("n") >= LEAST_TEXTS).crossJoin(F.broadcast(whole)).where(far).select("feature")
    names = spark.sparkContext.broadcast(np.array([r[0] for r in found.collect()], dtype=np.int64))
    rows = texts.mapInArrow(_pick(names), "grade int, features array<int>").toArrow()
    lists = rows["features"].combine_chunks()
    ends = np.cumsum(np.r_[0, lists.value_lengths().to_numpy(zero_copy_only=False)]).astype(int)
    values = lists.flatten().to_numpy()
    return fit_ordinal([values[a:b] for a, b in zip(ends[:-1], ends[1:])], rows["grade"].to_numpy().astype(int), n_grades)


def score_documents(documents: DataFrame, model: OrdinalModel) -> DataFrame:
    """Add ``expected_grade`` and ``tail_probability``, the chance of the highest grade, to every document."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    names = documents.columns

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                total = np.array([model.weights[text_features(t)].sum() for t in batch["_text"].to_pylist()])
                tails = model.tails(total)
                yield pa.RecordBatch.from_arrays([batch["_row"], pa.array(tails.sum(axis=1)), pa.array(tails[:, -1])],
                                                 ["_row", "expected_grade", "tail_probability"])

    row = documents.select(F.struct(*(F.col(f"`{c}`") for c in names)).alias("_row"), F.col("text").alias("_text"))
    kind = row.schema["_row"].dataType.simpleString()
    return row.mapInArrow(score, f"_row {kind}, expected_grade double, tail_probability double")


def grade(quality: Column, toxic: Column) -> Column:
    """Rating of a labelled document: 0 for poor text, 1 for good text that is toxic, 2 for good text."""
    return F.when(quality == 0, 0).when(toxic == 1, 1).when(quality == 1, 2)


def judge_documents(documents: DataFrame, labels: DataFrame, least_probability: float = 0.5) -> DataFrame:
    """Expected grade, probability of the best grade and verdict of every document, whose columns are in ``_row``."""
    ratings = labels.select("doc_id", grade(F.col("quality"), F.col("toxic")).alias("grade"))
    scored = score_documents(documents, train_classifier(documents, ratings, n_grades=3))
    return scored.withColumn("kept", F.col("tail_probability") >= least_probability)


def document_grades(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Grade of every document by its whole text."""
    judged = judge_documents(documents.select("doc_id", "text"), labels)
    return judged.select("_row.doc_id", "expected_grade", "tail_probability", "kept")


def keep_best(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents that probably have the best grade, with their columns unchanged."""
    return judge_documents(documents, labels).where("kept").select("_row.*")
