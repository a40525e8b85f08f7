"""The pipeline's stages on rows with missing and repeated ids, odd texts and columns of their own."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _secrets string, component_id string"


def made_up_texts():
    """Random words.  Credentials and insults in them are invented."""
    r = random.Random(11)
    return [" ".join(f"w{r.randrange(3000)}" for _ in range(r.randrange(30, 120))) for _ in range(60)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """``documents`` with extra columns named like the operators' own, and ``labels``."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    texts = made_up_texts()
    rows = [(i, t) for i, t in enumerate(texts)]
    rows += [(3, texts[3]), (3, texts[3]), (None, texts[5] + " end"), (None, texts[5] + " end"), (None, None), (70, None), (71, "")]
    rows += [(80, texts[7]), (81, texts[8] + " tail"), (82, texts[9] + " token=Zx81kQpL0vB2mN7r")]
    docs = spark.createDataFrame([(i, t, "en", "s" if (i or 0) % 2 else None, len(t or ""), "mine", "too") for i, t in rows], SCHEMA)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_one_row_of_each_document_stays(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, tables)
    assert left.columns == docs.columns
    ids = sorted((x["doc_id"] is None, x["doc_id"] or 0) for x in left.collect())
    assert ids == sorted([(False, i) for i in [*range(60), 70, 71]] + [(True, 0)] * 2)


def test_whole_run(spark, tables):
    packed = corpus_pipeline.run(spark, tables)
    assert packed.count() > 0
    assert corpus_pipeline.run(spark, tables).count() == packed.count()


def test_every_stage_takes_an_empty_table(spark, tables):
    none = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, tables).count() == 0, name


def test_secrets_are_removed_and_lengths_stay_true(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    clean = {x["doc_id"]: x for x in corpus_pipeline.redact_secrets(spark, docs, tables).collect()}
    assert "Zx81kQpL0vB2mN7r" not in clean[82]["text"] and clean[82]["component_id"] == "too"
    assert all(x["n_chars"] == len(x["text"] or "") for x in clean.values())
