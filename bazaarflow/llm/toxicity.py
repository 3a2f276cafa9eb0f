"""Toxicity by a chain of linear classifiers.

Categories are predicted one after another.  Each model sees the words of a
text and the probabilities of the categories before it.  For training, those
probabilities come from models that haven't seen the text (out of fold), so
later models learn how far the earlier ones can be trusted on new texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaarflow.plans.storage import cut_lineage

#: Labelled documents to learn from at most, and folds.
TRAINING_ROWS = 10_000
FOLDS = 3
#: Steps of fitting; it ends before, once the models settle.
MOST_STEPS = 1_000
#: A word counts if its link to a category is stronger than chance gives once in a million words.
LEAST_CHI_SQUARE = 24.0
LEAST_DOCUMENTS = 5


def _terms(text: str) -> Column:
    """Distinct runs of letters, and of other signs, in lower case."""
    return F.array_distinct(F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\p{L}+|[^\p{L}\s]+"), F.lit(0)))


@dataclass
class ToxicityChain:
    """Fitted models in order of their categories."""

    categories: list[str]
    words: CountVectorizerModel | None
    models: list[LogisticRegressionModel]

    def score(self, rows: DataFrame, text: str = "text") -> DataFrame:
        """``rows`` with a column for each category's probability; 0 if
        nothing could be learnt.  Names that start with _chain are in use."""
        if self.words is None:
            return rows.withColumns({c: F.lit(0.0) for c in self.categories})
        scored = self.words.transform(rows.withColumn("_chain_terms", _terms(text)))
        for i, (category, model) in enumerate(zip(self.categories, self.models)):
            scored = _predict(model, scored, self.categories[:i], category)
        return scored.drop("_chain_terms", "_chain_words")


def _assemble(rows: DataFrame, earlier: list[str]) -> DataFrame:
    return VectorAssembler(inputCols=["_chain_words", *earlier], outputCol="_chain_features").transform(rows)


def _predict(model: LogisticRegressionModel, rows: DataFrame, earlier: list[str], category: str) -> DataFrame:
    scored = model.transform(_assemble(rows, earlier)).withColumn(category, vector_to_array("_chain_probability")[1])
    return scored.drop("_chain_features", "_chain_raw", "_chain_probability", "_chain_prediction")


def _fit(rows: DataFrame, earlier: list[str], label: str) -> LogisticRegressionModel:
    learner = LogisticRegression(
        featuresCol="_chain_features", labelCol=label, rawPredictionCol="_chain_raw", probabilityCol="_chain_probability",
        predictionCol="_chain_prediction", family="binomial", regParam=0.001, maxIter=MOST_STEPS,
    )
    return learner.fit(_assemble(rows, earlier))


def _telling_terms(sample: DataFrame, labels: list[str]) -> list[str]:
    """All words that are linked to a label, by chi-square, the strongest first.
    They come from a bounded sample, so their number is bounded as well."""
    totals = sample.agg(F.count("*").alias("n"), *[F.sum(c).alias(f"n_{c}") for c in labels])
    counts = sample.select(F.explode("_chain_terms").alias("term"), *labels).groupBy("term")
    counted = counts.agg(F.count("*").alias("df"), *[F.sum(c).alias(f"df_{c}") for c in labels]).filter(F.col("df") >= LEAST_DOCUMENTS)
    rows = counted.join(F.broadcast(totals))  # one row of totals

    def chi_square(c: str) -> Column:
        n, df, pos, both = (F.col(x).cast("double") for x in ("n", "df", f"n_{c}", f"df_{c}"))
        spread = df * (n - df) * pos * (n - pos)
        return F.when(spread > 0, n * F.pow(both * n - df * pos, 2) / spread).otherwise(0.0)

    strength = F.greatest(*[chi_square(c) for c in labels], F.lit(0.0))
    best = rows.select("term", strength.alias("s")).filter(F.col("s") >= LEAST_CHI_SQUARE).orderBy(F.desc("s"), "term")
    return [r.term for r in best.collect()]


def fit_toxicity_chain(documents: DataFrame, labels: DataFrame, categories: dict[str, Column]) -> ToxicityChain:
    """A chain over ``categories``, from each one's name to its 0/1 label as an
    expression on ``labels``, in order.

    Learns from ``TRAINING_ROWS`` labelled documents at most, chosen by a hash
    of doc_id.  Rows with a null label or doc_id are left out, and texts that
    repeat are learnt once, so that copies don't add weight.
    """
    names = list(categories)
    marks = [f"_chain_label_{i}" for i in range(len(names))]
    labelled = labels.select("doc_id", *[categories[n].cast("double").alias(m) for n, m in zip(names, marks)]).dropna()
    chosen = labelled.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # no more than TRAINING_ROWS
    sample = texts.select(F.xxhash64("text").alias("_chain_text"), _terms("text").alias("_chain_terms"), *marks)
    sample = cut_lineage(sample.dropDuplicates(["_chain_text"]))
    terms = _telling_terms(sample, marks)
    if not terms:
        return ToxicityChain(names, None, [])
    words = CountVectorizerModel.from_vocabulary(terms, inputCol="_chain_terms", outputCol="_chain_words")
    words.setBinary(True)
    rows = cut_lineage(words.transform(sample).withColumn("_chain_fold", F.pmod("_chain_text", F.lit(FOLDS))).drop("_chain_terms"))
    models = []
    for i, (name, mark) in enumerate(zip(names, marks)):
        models.append(_fit(rows, names[:i], mark))
        if i + 1 < len(names):
            unseen = [
                _predict(_fit(rows.filter(F.col("_chain_fold") != k), names[:i], mark), rows.filter(F.col("_chain_fold") == k), names[:i], name)
                for k in range(FOLDS)
            ]
            rows = cut_lineage(unseen[0].unionByName(unseen[1]).unionByName(unseen[2]))
    return ToxicityChain(names, words, models)


def quality_then_toxic() -> dict[str, Column]:
    """Texts of low quality first: junk and abuse come with different words,
    and the second model learns to tell them apart."""
    return {"p_low_quality": 1 - F.col("quality"), "p_toxic": F.col("toxic")}


def toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, p_low_quality, p_toxic, toxic) for every row of ``documents``.

    ``toxic`` holds from a probability of one half.  Null and empty texts are
    scored as texts without words.  Without labelled documents, or if no word
    tells labels apart, probabilities are 0.  Other columns are ignored.
    """
    chain = fit_toxicity_chain(documents, labels, quality_then_toxic())
    scored = chain.score(documents.select("doc_id", "text"))
    return scored.select("doc_id", "p_low_quality", "p_toxic", (F.col("p_toxic") >= 0.5).alias("toxic"))


def drop_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` without those that ``toxicity`` calls toxic."""
    chain = fit_toxicity_chain(documents, labels, quality_then_toxic())
    rows = documents.select(F.struct("*").alias("row"), F.col("text"))
    return chain.score(rows).filter(F.col("p_toxic") < 0.5).select("row.*")
