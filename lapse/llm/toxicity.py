"""Toxicity classifier learnt from toxic examples and unlabelled text.

Only the toxic labels are trusted; everything else counts as unlabelled and may
hold toxic texts too. With ``prior``, the share of toxic texts, the risk of a
classifier on the clean texts is the risk on unlabelled ones less ``prior`` times
that of taking toxic texts for clean. Where training drives this estimate below
zero it has begun to learn the sample by heart, and steps back instead.

The classifier is linear. Its features are those words and word openings that
toxic examples hold far more often than unlabelled texts do, so long clean texts
gather no evidence from their many ordinary words, and inflected forms of a word
count although no example had them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType

from lapse.llm.features import training_sample, word_and_prefix_slots
from lapse.llm.text_arrays import TextBytes, chunks, in_small_batches
from lapse.session import read_table

SLOTS = 1 << 22
TOXIC_EXAMPLES = 4_000  # labelled toxic documents that the model is fitted on
UNLABELLED_EXAMPLES = 12_000  # other documents that it is fitted on
FOLDS, HELD_OUT = 4, 2  # documents whose id hashes to this fold are held out
REJECT_FROM = 0.3
USUAL_PRIOR = 0.1
MIN_LIFT = 0.4  # of the highest lift a feature can have, one over the prior
CHANCE = 50  # expected number, at most, of features that chance alone chooses; training gives them little weight
MOST_COUNTED = 4  # times that a word counts in a text
STEPS, STEP_SIZE, SHRINKAGE = 600, 0.5, 1e-4


def _text_slots(texts: pa.Array, kept: np.ndarray | None = None):
    """For each chunk: number of texts, and the distinct slots of each with how often
    they stand there and their text."""
    for part in chunks(texts):
        batch = TextBytes(part, fold_case=True)
        slots, owners = word_and_prefix_slots(batch, SLOTS)
        if kept is not None:
            known = kept[slots]
            slots, owners = slots[known], owners[known]
        pairs, counts = np.unique(owners.astype(np.int64) * SLOTS + slots, return_counts=True)
        yield len(batch), pairs % SLOTS, np.minimum(MOST_COUNTED, counts), pairs // SLOTS


def _slots(text: str, kept: np.ndarray | None = None) -> Column:
    """Column of the slots of each text, each as often as it counts. With ``kept``, an
    ordered array, only those in it."""
    mask = None
    if kept is not None:
        mask = np.zeros(SLOTS, dtype=bool)
        mask[kept] = True
    shared = SparkSession.active().sparkContext.broadcast(mask)

    @F.arrow_udf(ArrayType(IntegerType()))
    def slots_of(texts: pa.Array) -> pa.Array:
        out = []
        for size, slots, counts, owners in _text_slots(texts, shared.value):
            cuts = np.searchsorted(np.repeat(owners, counts), np.arange(1, size))
            out += np.split(np.repeat(slots, counts).astype(np.int32), cuts)
        return pa.array(out, pa.list_(pa.int32()))

    return slots_of(text)


@dataclass
class ToxicityModel:
    """Slots that count as evidence, in order, with their weights."""

    bias: float
    slots: np.ndarray
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        kept = np.zeros(SLOTS, dtype=bool)
        kept[self.slots] = True
        margins = [
            self.bias + np.bincount(owners, self.weights[np.searchsorted(self.slots, slots)] * counts, minlength=size)
            for size, slots, counts, owners in _text_slots(texts, kept)]
        return 1 / (1 + np.exp(-np.concatenate([*margins, np.zeros(0)])))


def telling_slots(examples: DataFrame, prior: float) -> np.ndarray:
    """Slots, in order, that toxic examples hold far more often than unlabelled ones.

    ``examples`` has ``text`` and ``is_toxic``. The slots are counted on the cluster,
    and those chosen are few: each must make it unlikely that chance chose it.
    """
    size = examples.groupBy("is_toxic").count().collect()
    toxic, others = (sum(r["count"] for r in size if r["is_toxic"] == flag) for flag in (1, 0))
    if not toxic or not others or not 0 < prior < 1:
        return np.zeros(0, np.int64)
    counts = (
        examples.select("is_toxic", F.explode(F.array_distinct(_slots("text"))).alias("slot"))
        .groupBy("slot").agg(F.sum("is_toxic").alias("in_toxic"), F.sum(1 - F.col("is_toxic")).alias("in_others"))
    )
    lift = (F.col("in_toxic") / toxic) / ((F.col("in_others") + prior) / others)
    needed = np.log(SLOTS / CHANCE)
    chosen = counts.where((lift >= MIN_LIFT / prior) & (F.col("in_toxic") * F.log(F.greatest(lift, F.lit(1.0))) >= needed))
    return np.sort(chosen.select("slot").toArrow()["slot"].to_numpy().astype(np.int64))


def fit(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float) -> ToxicityModel:
    """Fit on the telling slots of each example; see the module's description.

    Where no example has any, every text scores the same low value.
    """
    examples = [*toxic, *unlabelled]
    if not toxic or not unlabelled or not sum(map(len, toxic)):
        return ToxicityModel(-4.0, np.zeros(0, np.int64), np.zeros(0))
    rows = np.repeat(np.arange(len(examples)), [len(x) for x in examples])
    pairs, value = np.unique(rows * SLOTS + np.concatenate(examples), return_counts=True)
    row = pairs // SLOTS
    slots, feature = np.unique(pairs % SLOTS, return_inverse=True)
    count = len(slots)
    is_toxic = np.arange(len(toxic) + len(unlabelled)) < len(toxic)
    share = np.where(is_toxic, 1 / len(toxic), 1 / len(unlabelled))

    parameters = np.append(np.zeros(count), np.log(prior))
    squares = np.zeros(count + 1)
    for step in range(1, STEPS + 1):
        margin = parameters[-1] + np.bincount(row, parameters[feature] * value, minlength=len(share))
        score = 1 / (1 + np.exp(-margin))
        clean_risk = score * share  # what each text costs as a clean one; one less the score as a toxic one
        excess = clean_risk[~is_toxic].sum() - prior * clean_risk[is_toxic].sum()
        rise = share * score * (1 - score)
        as_clean = np.where(is_toxic, -prior, 1) * rise
        slope = -as_clean if excess < 0 else as_clean - np.where(is_toxic, prior, 0) * rise
        gradient = np.append(np.bincount(feature, slope[row] * value, minlength=count), slope.sum())
        gradient[:-1] += SHRINKAGE * parameters[:-1]
        squares = 0.9 * squares + 0.1 * gradient**2
        parameters -= STEP_SIZE / np.sqrt(step) * gradient / np.sqrt(squares + 1e-12)
    return ToxicityModel(float(parameters[-1]), slots, parameters[:-1])


def learn(docs: DataFrame, labels: DataFrame, fold: Column, prior: float | None = None) -> ToxicityModel:
    """Fit on documents within ``fold``: a bounded sample of the toxic ones, and one
    of all others, labelled or not, as unlabelled text.

    ``prior`` is the share of toxic texts. Without it, it is that among the labels, or
    ``USUAL_PRIOR`` where these name toxic texts only and so tell nothing about it."""
    docs = in_small_batches(docs).select("doc_id", "text")
    if prior is None:
        prior = labels.where(fold & F.col("toxic").isin(0, 1)).agg(F.avg("toxic")).first()[0] or 0.0
        prior = USUAL_PRIOR if prior == 1 else prior
    toxic = training_sample(docs, labels.where("toxic = 1"), "toxic", fold, TOXIC_EXAMPLES)
    ids = docs.where(fold).select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(UNLABELLED_EXAMPLES)
    others = docs.join(F.broadcast(ids), "doc_id")
    examples = toxic.select("doc_id", "text", F.lit(1).alias("is_toxic")).unionByName(
        others.select("doc_id", "text", F.lit(0).alias("is_toxic")))
    rows = (
        examples.select("doc_id", "is_toxic", _slots("text", telling_slots(examples, prior)).alias("slots"))
        .toArrow().sort_by([("doc_id", "ascending"), ("is_toxic", "ascending")])
    )
    slots = dict(zip((1, 0), ([], [])))
    for flag, found in zip(rows["is_toxic"].to_pylist(), rows["slots"]):
        slots[flag].append(found.values.to_numpy().astype(np.int64))
    return fit(slots[1], slots[0], prior)


def score_column(model: ToxicityModel, text: str = "text") -> Column:
    """Column of the chance that a text is toxic; null counts as empty."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf(DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(texts))

    return score(text)


def score_toxicity(docs: DataFrame, labels: DataFrame, prior: float | None = None) -> DataFrame:
    """Toxicity score of every document.

    Returns ``doc_id``, ``held_out`` (neither its label nor its text was used),
    ``score`` and ``predicted``. Null texts score as empty ones. Repeated rows each
    give a row; without toxic labels all scores are low; other columns are ignored.
    For ``prior`` see ``learn``.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT
    model = learn(docs, labels, ~held_out, prior)
    return docs.select("doc_id", held_out.alias("held_out"), score_column(model).alias("score")).withColumn(
        "predicted", (F.col("score") >= REJECT_FROM).cast("int"))


def drop_toxic_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that do not score as toxic, with all their columns, by a
    model fitted on all labels."""
    return docs.where(score_column(learn(docs, labels, F.lit(True))) < REJECT_FROM)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document; see ``score_toxicity``."""
    return score_toxicity(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
