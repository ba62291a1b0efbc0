"""Language of documents, from their text and from what surrounds it."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sealroll.llm.common import Stages, columns, small, text_slices

BUCKETS = 1 << 16
#: Neighbouring trigrams overlap, so each adds a third of its evidence.
TRIGRAM_WEIGHT = 1 / 3
#: Log likelihood that a text may lack before it counts as foreign to a language; only matters for short texts.
SLACK = 20.0
#: ISO 639 code for a language that can't be determined.
UNDETERMINED = "und"


def _trigrams(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Bucket of the trigram of bytes that starts at each byte; ``BUCKETS`` where a text ends first."""
    lower = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint32)
    grams = np.full(len(data), BUCKETS, np.uint32)
    packed = lower[:-2] << 16 | lower[1:-1] << 8 | lower[2:]
    grams[:-2] = packed * np.uint32(0x9E3779B1) >> np.uint32(16)
    ends = offsets[1:][offsets[1:] > offsets[:-1]]
    grams[ends - 1] = BUCKETS
    grams[np.maximum(ends - 2, 0)] = BUCKETS
    return grams


@dataclass
class TextModel:
    """Naive Bayes over byte trigrams: log probabilities by bucket and language.

    ``floors`` has the least log likelihood per trigram of texts in each language.
    ``any_text`` is a model of texts in whatever language: what fits neither is noise.
    """

    languages: list[str]
    table: np.ndarray
    floors: np.ndarray | None = None
    any_text: TextModel | None = None

    def log_likelihoods(self, offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
        out = np.zeros((len(offsets) - 1, len(self.languages)))
        filled = np.flatnonzero(offsets[1:] > offsets[:-1])
        if len(filled):
            grams = _trigrams(offsets, data)
            for i in range(len(self.languages)):
                out[filled, i] = np.add.reduceat(self.table[i][grams], offsets[filled], dtype=np.float64)
        return out * TRIGRAM_WEIGHT

    def foreign(self, offsets: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Whether texts with these log likelihoods fit none of the languages."""
        if self.floors is None:
            return np.full(len(scores), not self.languages)
        trigrams = np.maximum(np.diff(offsets) - 2, 0)[:, None]
        return (scores / TRIGRAM_WEIGHT + SLACK < trigrams * self.floors).all(axis=1)

    def noise(self, offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
        """Whether texts are unlike the texts of any language in the corpus."""
        if self.any_text is None or not self.any_text.languages:
            return np.zeros(len(offsets) - 1, bool)
        return self.any_text.foreign(offsets, self.any_text.log_likelihoods(offsets, data))


def primary(declared: str) -> Column:
    """Primary subtag of a declared language (``en`` of ``en-GB``); null if there is none."""
    tag = F.regexp_extract(F.lower(F.trim(declared)), r"^([a-z]{2,3})([-_].*)?$", 1)
    return F.when(tag != "", tag)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigrams of one task's texts: ``language``, ``bucket`` and ``n``."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        declared = batch.column(1).to_pylist()
        for row, end, offsets, data in text_slices(batch.column(0)):
            grams = _trigrams(offsets, data) if len(data) > 2 else np.zeros(0, np.uint32)
            texts: dict[str, list[np.ndarray]] = {}
            for i in range(row, end):
                texts.setdefault(declared[i], []).append(grams[offsets[i - row] : offsets[i - row + 1]])
            for language, own in texts.items():
                counts.setdefault(language, np.zeros(BUCKETS + 1, np.int64))
                counts[language] += np.bincount(np.concatenate(own), minlength=BUCKETS + 1)
    for language, n in counts.items():
        found = np.flatnonzero(n[:BUCKETS])
        columns = [pa.array([language] * len(found), pa.string()), pa.array(found, pa.int32()), pa.array(n[found], pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=["language", "bucket", "n"])


def fit_text_model(documents: DataFrame, text: str, declared: str | None, max_texts: int | None = None, min_texts: int = 10, seed: int = 5, low: float = 0.05, discount: int = 0) -> TextModel:
    """Fit the text model on all texts that declare a language.

    Every language that ``min_texts`` texts declare is in the model, however
    rare it is among them. Each takes 256 KB of memory. For a quick trial,
    ``max_texts`` limits the fit to about that many random texts of each language.

    Each text is also scored by the counts of the others in its
    language. The floor of a language lies three quarters of the way from the
    quantile ``low`` of these scores to the score of random bytes. ``discount``
    is taken off every trigram's count, so that a text doesn't count as
    usual for its own rare trigrams.
    """
    language = primary(declared) if declared else F.lit(None).cast("string")
    labelled = documents.select(F.col(text).alias("text"), language.alias("language")).where("text is not null and language is not null")
    declared_by = labelled.groupBy("language").count().where(F.col("count") >= min_texts).collect()  # one row per language
    if not declared_by:
        return TextModel([], np.zeros((0, BUCKETS + 1), np.float32))
    languages = sorted(r["language"] for r in declared_by)
    texts = labelled.where(F.col("language").isin(languages))
    if max_texts is not None:
        texts = Stages(documents.sparkSession, "language_model").keep(texts.sampleBy("language", {r["language"]: min(1.0, max_texts / r["count"]) for r in declared_by}, seed))
    at = {language: i for i, language in enumerate(languages)}
    found = texts.mapInArrow(_counted, "language string, bucket int, n long").groupBy("language", "bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((len(languages), BUCKETS), np.int64)
    counts[[at[x] for x in found["language"].to_pylist()], found["bucket"].to_numpy()] = found["n"].to_numpy()
    totals = counts.sum(axis=1)
    table = np.zeros((len(languages), BUCKETS + 1), np.float32)
    for i in range(len(languages)):
        table[i, :BUCKETS] = np.log((np.maximum(counts[i] - discount, 0) + 0.1) / (totals[i] + 0.1 * BUCKETS))
    shared = documents.sparkSession.sparkContext.broadcast((counts, totals))

    def held_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = shared.value
        for batch in batches:
            declared, fits = batch.column(1).to_pylist(), []
            for row, end, offsets, data in text_slices(batch.column(0)):
                grams = _trigrams(offsets, data) if len(data) > 2 else np.zeros(0, np.uint32)
                for i in range(row, end):
                    own = grams[offsets[i - row] : offsets[i - row + 1]]
                    own, n = np.unique(own[own < BUCKETS], return_counts=True)
                    language = at[declared[i]]
                    others = np.log((counts[language, own] - n + 0.1) / (totals[language] - n.sum() + 0.1 * BUCKETS))
                    fits.append(float(others @ n / n.sum()) if len(n) else None)
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(fits, pa.float64())], names=["language", "fit"])

    fits = texts.mapInArrow(held_out, "language string, fit double").groupBy("language").agg(F.percentile_approx("fit", low).alias("low"))
    lows = dict(fits.collect())  # one row per language
    random_bytes = table[:, :BUCKETS].mean(axis=1, dtype=np.float64)
    usual = np.array([random_bytes[i] if lows[x] is None else lows[x] for i, x in enumerate(languages)])
    return TextModel(languages, table, usual + 0.75 * (random_bytes - usual))


def fit_models(documents: DataFrame, text: str, declared: str | None) -> TextModel:
    """The text model, with a second one of all texts, labelled or not, to tell noise from unknown languages.

    Up to a quarter of all texts may be noise without passing for a language.
    """
    unlabelled = documents.select(F.col(text).alias("text"), F.lit(UNDETERMINED).alias("any"))
    return replace(fit_text_model(documents, text, declared), any_text=fit_text_model(unlabelled, "text", "any", low=0.25, discount=1))


def host_priors(evidence: DataFrame, languages: int, stages: Stages, strength: float = 20.0) -> DataFrame:
    """``host`` and ``prior``, log probabilities of the languages on that host.

    ``evidence`` has ``host``, ``suffix`` and ``chances`` of each document. The
    counts of a host are smoothed by the shares of its address suffix, those by
    the shares of all documents, each with the weight of ``strength`` documents.
    """
    counts = evidence.select("host", "suffix", F.posexplode("chances").alias("i", "n"))
    counts = stages.keep(counts.groupBy("host", "suffix", "i").agg(F.sum("n").alias("n")))
    overall = dict(counts.groupBy("i").agg(F.sum("n")).collect())  # one row per language
    total = sum(overall.values())
    base = F.array(*[F.lit((overall.get(i, 0.0) + 1) / (total + languages)) for i in range(languages)])
    by_suffix = counts.groupBy("suffix", "i").agg(F.sum("n").alias("n"))
    all_n = F.sum("n").over(Window.partitionBy("suffix"))
    by_suffix = by_suffix.select("suffix", "i", ((F.col("n") + strength * base[F.col("i")]) / (all_n + strength)).alias("share"))
    host_n = F.sum("n").over(Window.partitionBy("host", "suffix"))
    priors = counts.withColumn("host_n", host_n).join(small(stages.keep(by_suffix)), ["suffix", "i"])
    chance = F.log((F.col("n") + strength * F.col("share")) / (F.col("host_n") + strength))
    priors = priors.groupBy("host").agg(F.array_sort(F.collect_list(F.struct("i", chance.alias("p")))).alias("prior"))
    return stages.keep(priors.select("host", F.col("prior.p").alias("prior")))


def identify_languages(
    documents: DataFrame,
    text: str = "text",
    declared: str | None = "lang",
    host: str | None = "source",
    trust: float = 0.9,
    model: TextModel | None = None,
) -> DataFrame:
    """Add ``language`` and ``language_probability`` to every row.

    Bayes' rule joins four kinds of evidence: the likelihood of the text under
    a trigram model, the language that the markup declares (right with
    probability ``trust``), and the languages usual on the host and under its
    address suffix, the part after the last dot. Missing evidence counts for
    nothing. Without a ``model`` one is fitted on the declared languages.

    A text that fits none of the declared languages but resembles other texts of
    the corpus is in a language that too few texts declare. It is ``und``, with a
    null probability. A text that is null, has no letter or resembles nothing,
    such as noise, has no language: both columns are null. Columns of these
    names in the input are replaced.
    """
    found = _identified(documents, text, declared, host, trust, model)
    kept = [F.col(f"row.`{c}`") for c in documents.columns if c.lower() not in ("language", "language_probability")]
    return found.select(*kept, "language", "language_probability")


def _identified(
    documents: DataFrame,
    text: str = "text",
    declared: str | None = "lang",
    host: str | None = "source",
    trust: float = 0.9,
    model: TextModel | None = None,
) -> DataFrame:
    """``row`` with all input columns, ``language`` and ``language_probability``."""
    stages = Stages(documents.sparkSession, "languages")
    row = F.struct(*columns(documents)).alias("row")
    model = model or fit_models(documents, text, declared)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("array<double>")
    def likelihoods(column: pa.Array) -> pa.Array:
        """Scores by language; none for texts foreign to all languages, null for noise."""
        found, sizes, noise = [np.zeros(0)], [np.zeros(0, np.int32)], [np.zeros(0, bool)]
        for _, _, offsets, data in text_slices(column):
            scores = shared.value.log_likelihoods(offsets, data)
            foreign = shared.value.foreign(offsets, scores)
            found.append(scores[~foreign].ravel())
            sizes.append(np.where(foreign, 0, scores.shape[1]))
            noise.append(foreign & shared.value.noise(offsets, data) if foreign.any() else foreign)
        ends = np.cumsum(np.concatenate([[0], *sizes]), dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)), mask=pa.array(np.concatenate(noise)))

    languages = F.lit(model.languages).cast("array<string>")
    told = F.array_position(languages, primary(declared)) if declared else F.lit(0)
    at = F.lower(F.trim(F.col(host).cast("string"))) if host else F.lit("")
    scored = documents.select(row, F.coalesce(at, F.lit("")).alias("host"), F.coalesce(told, F.lit(0)).alias("told"), F.rlike(text, F.lit(r"\p{L}")).alias("letters"), likelihoods(text).alias("text_score"))
    right, wrong = math.log(trust), math.log((1 - trust) / max(1, len(model.languages) - 1))
    told_score = lambda i: F.when(F.col("told") == 0, 0.0).when(F.col("told") == i + 1, right).otherwise(wrong)
    scored = scored.withColumn("score", F.transform("text_score", lambda x, i: x + told_score(i))).drop("text_score", "told")

    evidence = scored.where("letters and size(score) > 0").select("host", F.regexp_extract("host", r"\.([^.]+)$", 1).alias("suffix"), _chances("score").alias("chances"))
    priors = host_priors(evidence, len(model.languages), stages)
    joined = scored.join(small(priors), "host", "left")
    joined = joined.withColumn("chances", _chances(F.when(F.col("prior").isNull(), F.col("score")).otherwise(F.zip_with("score", "prior", lambda a, b: a + b))))
    best = F.array_max("chances")
    language = F.when(F.size("score") == 0, UNDETERMINED).otherwise(F.get(languages, (F.array_position("chances", best) - 1).cast("int")))
    return joined.select("row", F.when(F.col("letters"), language).alias("language"), F.when(F.col("letters"), best).alias("language_probability"))


def _chances(scores: Column | str) -> Column:
    """Probabilities from log scores; none from none."""
    scores = F.col(scores) if isinstance(scores, str) else scores
    raised = F.transform(scores, lambda x: F.exp(x - F.array_max(scores)))
    return F.transform(raised, lambda x: x / F.aggregate(raised, F.lit(0.0), lambda a, b: a + b))


def keep_languages(documents: DataFrame, accepted: list[str] | None = None, min_probability: float = 0.5, **options) -> DataFrame:
    """The documents in a language, or in one of the ``accepted`` ones, with their own columns.

    Without ``accepted`` only texts without letters and noise go: a document
    stays however few texts declare its language. With it, the language must be
    named and have ``min_probability``; an error is raised if no language could
    be learnt. Takes the options of :func:`identify_languages`.
    """
    model = options.pop("model", None) or fit_models(documents, options.get("text", "text"), options.get("declared", "lang"))
    found = _identified(documents, model=model, **options).where("language is not null")
    if accepted is not None:
        if not model.languages and not documents.isEmpty():
            raise ValueError("no language can be told: too few texts declare one, and no model is given")
        found = found.where(F.col("language").isin(accepted) & (F.col("language_probability") >= min_probability))
    return found.select("row.*")
