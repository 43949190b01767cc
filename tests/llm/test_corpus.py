"""End-to-end tests for the named text queries and the corpus pipeline."""

import html
import re
import zlib
from hashlib import sha256

import duckdb
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

import corpus_pipeline
from reelstats.llm import corpus, queries, sql
from reelstats.llm.corpus import read_table
from reelstats.sources.scratch import materialize
from tests.comparing import assert_rows_equal
from tests.llm.samples import (
    COLLIDING_DOCS_SCHEMA,
    DOCS_SCHEMA,
    abusive,
    junk,
    prose,
    with_colliding_columns,
)


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def made_up_folder(frame, tmp_path_factory) -> str:
    """Write a synthetic labelled corpus that cycles through two clean, one junk and one toxic document."""
    path = tmp_path_factory.mktemp("corpus")
    text_factories = [prose, prose, junk, abusive]
    docs = frame(DOCS_SCHEMA, [(n, text_factories[n % 4](n)) for n in range(400)])
    labels = [(n, int(n % 4 != 2), int(n % 4 == 3)) for n in range(400)]
    docs.write.parquet(str(path / "documents.parquet"))
    frame("doc_id long, quality int, toxic int", labels).write.parquet(
        str(path / "labels.parquet")
    )
    return str(path)


def test_exact_copy_groups_match_reference_sql(spark, folder):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{folder}/documents.parquet'"
        )
        expected = connection.sql(sql.EXACT_COPY_GROUPS).fetchall()
    assert_rows_equal(queries.exact_copy_groups(spark, folder), expected)


def test_main_texts_match_article_element_blocks(spark, folder):
    expected = []
    for page_id, url, page in pd.read_parquet(f"{folder}/pages.parquet").itertuples(
        index=False
    ):
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        words = (html.unescape(re.sub("<.*?>", "", block)).split() for block in blocks)
        text = "\n".join(" ".join(block) for block in words if block)
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(queries.page_main_texts(spark, folder), expected)


def test_tokenization_round_trips_every_document(spark, folder):
    docs = pd.read_parquet(f"{folder}/documents.parquet")
    expected = [
        (n, sha256(t.encode()).hexdigest(), len(t))
        for n, t in zip(docs.doc_id, docs.text)
    ]
    actual_df = queries.token_round_trips(spark, folder)
    assert_rows_equal(
        actual_df.select("doc_id", "decoded_sha256", "covered_chars"), expected
    )


def test_url_verdicts_use_longest_matching_rule(spark, folder):
    rows = queries.url_verdicts(spark, folder).collect()
    assert len(rows) == read_table(spark, folder, "pages").count()
    for row in rows:
        host_rules = (
            rule for rule in corpus.URL_RULES if row.host.endswith(f".{rule.host}")
        )
        matches = [
            (str(rule), rule.verdict)
            for rule in host_rules
            if row.path.startswith(rule.path)
        ]
        longest_match = max(
            matches, key=lambda match: len(match[0]), default=(None, "allow")
        )
        assert (row.rule, row.verdict) == longest_match


@pytest.mark.parametrize(
    "query, labels, min_recall",
    [
        (queries.quality_scores, corpus.QUALITY_LABELS, 0.97),
        (queries.toxicity_scores, corpus.TOXICITY_LABELS, 0.85),
    ],
)
def test_held_out_accuracy(spark, data_root, query, labels, min_recall):
    scores = query(spark, str(data_root / "sf0.1")).toPandas()
    folds = scores.doc_id.map(lambda doc_id: zlib.crc32(b"%d" % doc_id) % labels.folds)
    assert (scores.held_out == (folds == labels.held_out_fold)).all()
    held_out = scores[scores.held_out].merge(
        pd.read_parquet(data_root / "sf0.1" / "labels.parquet")
    )
    is_correct = held_out.predicted == held_out[labels.column]
    assert is_correct.mean() > 0.98
    assert is_correct.groupby(held_out[labels.column]).mean().min() > min_recall


@pytest.mark.parametrize(
    "query, labels",
    [
        (queries.quality_scores, corpus.QUALITY_LABELS),
        (queries.toxicity_scores, corpus.TOXICITY_LABELS),
    ],
)
def test_held_out_labels_do_not_leak_into_scores(
    spark, made_up_folder, tmp_path, query, labels
):
    label = col(labels.column)
    flipped_label = when(labels.is_held_out(), 1 - label).otherwise(label)
    flipped_df = read_table(spark, made_up_folder, "labels").withColumn(
        labels.column, flipped_label
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    docs = read_table(spark, made_up_folder, "documents")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows_equal(
        query(spark, str(tmp_path)), query(spark, made_up_folder).collect()
    )


def test_each_stage_drops_only_expected_rows(spark, frame, made_up_folder):
    clean_rows = [(n, prose(n)) for n in range(1000, 1040)] + [(None, prose(999))]
    dropped_by_stage = {
        "quality": [(1, junk(2001)), (2, junk(2002))],
        "toxicity": [(3, abusive(2003))],
        "exact_dedup": [(4, prose(1000)), (1001, prose(1001)), (None, prose(1002))],
        "simhash_near_dedup": [(3000, prose(1003).replace(". ", ".\n", 1))],
    }
    rows = clean_rows + [
        row for dropped in dropped_by_stage.values() for row in dropped
    ]
    docs = frame(COLLIDING_DOCS_SCHEMA, with_colliding_columns(rows))
    *filters, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filters:
        docs = materialize(stage(spark, docs, made_up_folder))
        for row in dropped_by_stage[name]:
            rows.remove(row)
        assert_rows_equal(docs, with_colliding_columns(rows))
    assert_rows_equal(
        pack(spark, docs, made_up_folder).select("doc_id"),
        [row[:1] for row in clean_rows],
    )


@pytest.mark.parametrize("rows", [[], [(None, None), (1, ""), (1, "")]])
def test_every_stage_handles_empty_tables_and_texts(spark, frame, made_up_folder, rows):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, frame(DOCS_SCHEMA, rows), made_up_folder).count() <= len(
            rows
        )


def test_pipeline_packs_exactly_the_clean_documents(spark, made_up_folder, tmp_path):
    pieces = corpus_pipeline.run(spark, made_up_folder)
    assert_rows_equal(pieces.select("doc_id"), [(n,) for n in range(400) if n % 4 < 2])
    corpus_pipeline.main([made_up_folder, str(tmp_path / "out"), "--sequences"])
    ids_by_sequence = dict(
        spark.read.parquet(str(tmp_path / "out")).select("sequence_id", "ids").collect()
    )
    for piece in pieces.collect():
        ids = ids_by_sequence[piece.sequence_id][4 * piece.offset :][: 4 * piece.length]
        assert zlib.crc32(ids) == piece.ids_crc32
