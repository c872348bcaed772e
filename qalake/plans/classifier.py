"""Classifier jobs: split, label index, words, hashed counts, training, evaluation,
saving, reloading and scoring.

Training always fits a new model and stores it under the shared folder.  Jobs
that need one (evaluation, reload, suggestions, stream scoring) take its folder,
or else the model last trained on these tables in this session.
"""

from __future__ import annotations

from pyspark.ml.feature import Tokenizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalake.operators import classify, clean, recommend
from qalake.plans.batch import clean_shards, clean_indexed_questions, scan_json_folder
from qalake.session import new_run_dir, stored

_TRAINED: dict[tuple[str, str], str] = {}


def training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify.training_rows(clean_shards(spark, tables_dir))


def split_train_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """line_id and split ('train' or 'test') of every clean shard question."""
    return training_rows(spark, tables_dir).select("line_id", classify.split_column("line_id").alias("split"))


def index_first_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label dictionary over all clean questions: label_tag, rows, label."""
    rows = training_rows(spark, tables_dir)
    indexer = classify.label_indexer().fit(rows)
    counts = rows.where(F.col("label_tag").isNotNull()).groupBy("label_tag").agg(F.count(F.lit(1)).alias("rows"))
    return indexer.transform(counts).select("label_tag", "rows", "label")


def tokenize_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """line_id and the lower-cased words of each clean question."""
    return Tokenizer(inputCol="content", outputCol="words").transform(training_rows(spark, tables_dir)).select(
        "line_id", "words"
    )


def hash_term_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(line_id, bucket, count) of every non-zero hashed term count."""
    words = classify.tokenizer().transform(training_rows(spark, tables_dir)).select("line_id", "words")
    return classify.term_frequencies(words, ["line_id"])


def train_model(spark: SparkSession, tables_dir: str) -> str:
    """Fit the classifier on the training split and store it in a new folder; returns the folder."""
    train, _ = classify.split_train_test(training_rows(spark, tables_dir))
    path = new_run_dir(spark, "tag_model")
    classify.save(classify.train(train), path)
    _TRAINED[spark.sparkContext.applicationId, tables_dir] = path
    return path


def model_dir(spark: SparkSession, tables_dir: str) -> str:
    """Folder of the classifier last trained on these tables in this session; trains it if needed."""
    return _TRAINED.get((spark.sparkContext.applicationId, tables_dir)) or train_model(spark, tables_dir)


def train_tag_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on the training split, save the model, and predict the test split."""
    model = classify.load(train_model(spark, tables_dir))
    _, test = classify.split_train_test(training_rows(spark, tables_dir))
    return classify.predict(model, test).select("line_id", "label_tag", "predicted_tag")


def evaluate_tag_classifier(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Test rows, accuracy and the majority-class accuracy of the trained classifier."""
    model = classify.load(model_path or model_dir(spark, tables_dir))
    _, test = classify.split_train_test(training_rows(spark, tables_dir))
    scored = classify.predict(model, test)
    return scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg((F.col("label") == 0.0).cast("double")).alias("majority_accuracy"),
    )


def save_tag_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the trained model is stored and what it holds."""
    path = model_dir(spark, tables_dir)
    model = classify.load(path)
    forest = model.stages[-1]
    return spark.createDataFrame(
        [(path, len(classify.labels_of(model)), len(model.stages[-2].getIndices()), forest.getNumTrees)],
        "model_dir string, labels int, features int, trees int",
    )


def load_and_predict(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Reload the saved model and predict first tags of clean index records."""
    model = classify.load(model_path or model_dir(spark, tables_dir))
    rows = clean_indexed_questions(spark, tables_dir).select("index_name", "hit_id", "content")
    return classify.predict(model, rows).select("index_name", "hit_id", "predicted_tag")


def suggest_tags_for_untagged(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Suggest a first tag for shard questions complete but for their tags."""
    model = classify.load(model_path or model_dir(spark, tables_dir))
    raw = scan_json_folder(spark, tables_dir)
    others = [F.col(f).isNotNull() for f in ("title", "content", "time", "views", "num_answer", "votes", "solved")]
    cond = others[0]
    for c in others[1:]:
        cond = cond & c
    untagged = raw.where(cond & ~clean.tagged()).select("line_id", clean.strip_html_batch(F.col("content")).alias("content"))
    return classify.predict(model, untagged, "suggested_tag").select("line_id", "suggested_tag")


def recommend_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five recommended tags for each test question, learned from all training questions.

    The model is stored in a new folder, from which `recommend.recommend` scores new questions.
    """
    train, test = classify.split_train_test(stored(clean_shards(spark, tables_dir), "tag_questions"))
    folder = new_run_dir(spark, "tag_recommender")
    recommend.learn_tags(train, folder)
    ranked = recommend.recommend(test, folder).join(test.select("line_id", "category"), "line_id")
    return ranked.select("line_id", "rank", "tag", F.coalesce(F.array_contains("category", F.col("tag")), F.lit(False)).alias("hit"))
