"""Language identification in two steps: the family first, then the language within the family.

Languages of different families differ in most of their letter sequences, so one linear model over
all families decides that step.  Close relatives share many sequences; each pair of them has a
linear support vector machine of its own that only learns what tells these two apart, and the
language that wins the most duels is predicted.

Both steps score the whole text by its byte trigrams (letters in lower case, everything else a
space), hashed to ``FEATURES`` columns: a text's score is the mean weight of its trigrams.  Models
are fitted with Spark ML on a bounded sample of labelled rows and are a few arrays of fixed size.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.ragged import groups_by_size
from storelens.sources.tables import read_table

# families of common languages by ISO 639-1 code; a language not listed is a family of its own
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "fy", "is", "lb", "nl", "no", "sv", "yi"],
    "romance": ["ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"],
    "slavic": ["be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "uralic": ["et", "fi", "hu"],
    "turkic": ["az", "kk", "tr", "uz"],
    "indo-aryan": ["bn", "gu", "hi", "mr", "ne", "pa", "ur"],
}
UNDETERMINED = "und"
FEATURES = 4096
CHUNK = 1 << 20

_FOLD = np.array([b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint8)  # letters stay


def family_of(lang: str) -> str:
    return next((name for name, langs in FAMILIES.items() if lang in langs), lang)


def _trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The feature of every trigram, where each text begins, and which trigrams are not blank."""
    raw = [t.lower().encode() for t in texts]
    data = _FOLD[np.frombuffer(b"  ".join([b"", *raw, b""]), np.uint8)].astype(np.uint32)
    code = data[:-2] | (data[1:-1] << np.uint32(8)) | (data[2:] << np.uint32(16))
    feature = (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - FEATURES.bit_length() + 1)
    size = np.array([len(r) + 2 for r in raw], np.int64)
    return feature, np.cumsum(size) - size, (data[1:-1] != 32)


@dataclass
class LanguageModel:
    """Weights over the trigram features.  ``duels`` holds, for each pair of related languages, the
    weights and the intercept that are positive for the second."""

    families: list[str] = field(default_factory=list)
    family_weights: np.ndarray | None = None  # families x (features + 1)
    members: dict[str, list[str]] = field(default_factory=dict)
    duels: dict[tuple[str, str], np.ndarray] = field(default_factory=dict)

    def predict(self, texts: list[str]) -> list[tuple[str, float]]:
        """``(language, score)`` of texts that hold a letter; scores lie in 0 to 1."""
        pairs = list(self.duels)
        rows = [*self.family_weights, *(self.duels[p] for p in pairs)]
        table = np.stack([w[:-1] for w in rows], 1).astype(np.float32)
        bias = np.array([w[-1] for w in rows])
        out = []
        for a, b in groups_by_size([len(t) for t in texts], CHUNK):
            feature, start, shown = _trigrams(texts[a:b])
            count = np.maximum(1, np.add.reduceat(shown, start, dtype=np.int64))
            sums = np.stack([np.add.reduceat(np.where(shown, column.take(feature), 0), start, dtype=np.float64) for column in table.T], 1)
            out += [self._decide(row, pairs) for row in sums / count[:, None] + bias]
        return out

    def _decide(self, scores: np.ndarray, pairs: list[tuple[str, str]]) -> tuple[str, float]:
        chance = np.exp(scores[: len(self.families)] - scores[: len(self.families)].max())
        best = int(chance.argmax())
        langs = self.members[self.families[best]]
        score = float(chance[best] / chance.sum())
        if len(langs) == 1:
            return langs[0], score
        wins, belief = dict.fromkeys(langs, 0), dict.fromkeys(langs, 1.0)
        for (x, y), margin in zip(pairs, scores[len(self.families):]):
            if x in wins:
                wins[y if margin > 0 else x] += 1
                sure = 1 / (1 + np.exp(-2 * min(abs(margin), 50)))
                belief[x] = min(belief[x], sure if margin <= 0 else 1 - sure)
                belief[y] = min(belief[y], sure if margin > 0 else 1 - sure)
        lang = max(langs, key=lambda k: (wins[k], belief[k], k))
        return lang, score * float(belief[lang])


def _features(texts: list[str]) -> np.ndarray:
    out = np.zeros((len(texts), FEATURES))
    for i, text in enumerate(texts):
        feature, _, shown = _trigrams([text])
        counts = np.bincount(feature[shown], minlength=FEATURES)
        out[i] = counts / max(1, counts.sum())
    return out


def fit_languages(labelled: DataFrame, per_language: int = 300, text_col: str = "text", lang_col: str = "lang",
                  key_col: str = "doc_id") -> LanguageModel:
    """Fits the two steps on about ``per_language`` rows of each language, picked by a hash of
    their key.  Rows without a language or without a letter are not learned from."""
    from pyspark.ml.classification import LinearSVC, LogisticRegression
    from pyspark.ml.functions import array_to_vector

    rows = labelled.where(F.col(lang_col).isNotNull() & has_letter(F.col(text_col)))
    sizes = {r["lang"]: r["n"] for r in rows.groupBy(F.col(lang_col).alias("lang")).agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return LanguageModel()
    langs = sorted(sizes)
    members: dict[str, list[str]] = {}
    for lang in langs:
        members.setdefault(family_of(lang), []).append(lang)
    families = sorted(members)
    share = F.element_at(F.create_map(*(F.lit(x) for k in langs for x in (k, min(1.0, per_language / sizes[k])))), F.col(lang_col))
    drawn = F.pmod(F.xxhash64(F.col(key_col), F.lit("language sample")), F.lit(1 << 30)) / F.lit(1 << 30)

    def features(batches):
        for batch in batches:
            texts, names = batch.column("text").to_pylist(), batch.column("lang")
            for a in range(0, len(texts), 256):
                flat = _features(texts[a:a + 256])
                lists = pa.ListArray.from_arrays(np.arange(0, flat.size + 1, FEATURES, dtype=np.int32), pa.array(flat.ravel()))
                yield pa.RecordBatch.from_arrays([names[a:a + 256], lists], ["lang", "features"])

    sample = (rows.where(drawn < share).select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
              .mapInArrow(features, "lang string, features array<double>")
              .select("lang", array_to_vector("features").alias("features")).coalesce(4).persist())

    def numbered(names: dict[str, int]) -> DataFrame:
        number = F.create_map(*(F.lit(x) for k, v in names.items() for x in (k, float(v))))
        return sample.where(F.col("lang").isin(list(names))).withColumn("label", F.element_at(number, F.col("lang")))

    try:
        model = LanguageModel(families, np.zeros((len(families), FEATURES + 1)), members)
        if len(families) > 1:
            fit = LogisticRegression(maxIter=12, regParam=1e-3, family="multinomial").fit(
                numbered({k: families.index(family_of(k)) for k in langs}))
            found = np.column_stack([fit.coefficientMatrix.toArray(), fit.interceptVector.toArray()])
            model.family_weights[: len(found)] = found
        for related in members.values():
            for x, y in combinations(related, 2):
                fit = LinearSVC(maxIter=12, regParam=1e-3).fit(numbered({x: 0, y: 1}))
                model.duels[x, y] = np.append(fit.coefficients.toArray(), fit.intercept)
        return model
    finally:
        sample.unpersist()


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` with ``lang_pred`` and ``score``, which replace columns of these names.

    A null text, a text without a letter, and any text under a model that learned no language is
    ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # some arrays of FEATURES numbers

    @F.pandas_udf("lang string, score double")
    def predict(texts):
        import pandas as pd

        found = np.flatnonzero(texts.notna()) if shared.value.families else []
        out = pd.DataFrame({"lang": [UNDETERMINED] * len(texts), "score": 0.0})
        if len(found):
            out.iloc[found] = shared.value.predict([texts.iloc[i] for i in found])
        return out

    told = predict(F.when(has_letter(F.col(text_col)), F.col(text_col)))
    return (docs.drop("lang_pred", "score").withColumn("_told", told)
            .withColumns({"lang_pred": F.col("_told.lang"), "score": F.col("_told.score")}).drop("_told"))


def is_held_out(key: Column) -> Column:
    """The quarter of rows that is never learned from and so measures accuracy."""
    return F.coalesce(F.crc32(key.cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from the documents that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_languages(docs.where(~is_held_out(F.col("doc_id"))))
    return identify_languages(docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "text"), model).drop("text")
