"""Tests for the corpus jobs on sample tables and for the pipeline on a synthetic corpus."""

import hashlib
import zlib

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from reelfolio import cli
from reelfolio.llm import jobs, jobs_sql
from reelfolio.llm.corpus import BYTE_VOCABULARY
from reelfolio.sources.scratch import materialize
from tests.llm.brute_force import (
    find_base_pii_spans,
    read_ranks,
    build_tiktoken_encoder,
)
from tests.llm.support import (
    collect_and_check_columns,
    create_documents_df,
    generate_text,
    get_tokenizer_path,
    add_conflicting_columns,
)
from tests.support import assert_matches_sql, create_df, collect_rows


def sample(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pandas()


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.near_duplicate_documents, jobs_sql.NEAR_DUPLICATE_DOCUMENTS),
        (jobs.benchmark_contamination, jobs_sql.BENCHMARK_CONTAMINATION),
        (jobs.near_duplicate_embeddings, jobs_sql.NEAR_DUPLICATE_EMBEDDINGS),
    ],
    ids=["documents", "benchmark", "embeddings"],
)
def test_job_matches_reference_sql(spark, sample_store, job, statement):
    assert_matches_sql(job(spark, sample_store), statement, sample_store)


def test_predicts_held_out_quality(spark, sample_store):
    predictions = jobs.document_quality(spark, sample_store).toPandas()
    assert list(predictions.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in predictions.doc_id
    ]
    held_out = predictions[predictions.held_out].merge(sample(sample_store, "labels"))
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() > 0.9


def test_identifies_held_out_languages(spark, sample_store):
    predictions = jobs.document_languages(spark, sample_store).toPandas()
    held_out = predictions[predictions.held_out].merge(
        sample(sample_store, "documents")
    )
    assert len(held_out) > 200 and (held_out.lang_pred == held_out.lang).mean() > 0.99


def test_flags_toxic_documents(spark, sample_store):
    predictions = jobs.document_toxicity(spark, sample_store).toPandas()
    labelled = predictions.merge(
        sample(sample_store, "labels"), on="doc_id", suffixes=("", "_label")
    )
    flag_rates = labelled.groupby("toxic_label").toxic.mean()
    assert flag_rates[0] < 0.01 and flag_rates[1] > 0.7


def test_reports_include_span_and_text_digests(spark, small_store):
    docs = sample(small_store, "documents")
    for row in (
        jobs.personal_data_report(spark, small_store)
        .toPandas()
        .merge(docs)
        .itertuples()
    ):
        spans = ["%s:%d:%d" % span for span in find_base_pii_spans(row.text)]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row.spans.startswith(",".join(spans))
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(spans)
    for row in (
        jobs.bpe_round_trip(spark, small_store).toPandas().merge(docs).itertuples()
    ):
        assert row.decoded_sha256 == hashlib.sha256(row.text.encode()).hexdigest()


def test_line_dedup_removes_all_text_from_exact_duplicates(spark, small_store):
    docs = sample(small_store, "documents").sort_values("doc_id")
    duplicate_ids = docs[docs.text.duplicated() & (docs.n_chars > 100)].doc_id
    cleaned = (
        jobs.repeated_line_removal(spark, small_store).toPandas().set_index("doc_id")
    )
    assert len(duplicate_ids) and set(cleaned.text[duplicate_ids]) == {""}


def test_cli_writes_token_files(spark, small_store, tmp_path, capsys):
    cli.main(
        ["packed_token_files", small_store, "--output-dir", str(tmp_path)],
        cli.discover_jobs(jobs),
    )
    assert "ids_crc32" in capsys.readouterr().out
    assert sample(tmp_path / "tokens", "manifest").n_documents.sum() == 200


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """A corpus with a case for each stage. The insult and the address are made up for the test."""
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = {n: generate_text(n) for n in range(100)}
    texts |= {n: f"{generate_text(n)} blorf" for n in range(100, 111)}
    texts |= {
        200: generate_text(1).upper(),
        201: f"{generate_text(2)} more",
        202: generate_text(110),
        203: None,
        204: "",
    }
    texts |= {
        300: f"{generate_text(300)} {generate_text(999, 12)}",
        400: f"{generate_text(400)} zorb@example.com",
    }
    docs = create_documents_df(
        spark, [*texts.items(), (5, texts[5]), (None, generate_text(500))]
    )
    tables = {
        "documents": add_conflicting_columns(
            docs.selectExpr("*", "bigint(length(text)) AS n_chars"), *ADDED_COLUMNS
        ),
        "labels": create_df(
            spark, [(n, int(n >= 100)) for n in range(110)], "doc_id long, toxic int"
        ),
        "benchmark": create_df(
            spark, [(1, generate_text(999, 30))], "item_id long, text string"
        ),
    }
    for table_name, df in tables.items():
        df.write.parquet(f"{data_dir}/{table_name}.parquet")
    return str(data_dir)


# Columns added by the operators that the pipeline stages call.
ADDED_COLUMNS = [
    "toxic",
    "grade",
    "hits",
    "contaminated",
    "spans",
    "redacted_text",
    "decoded",
]


def test_each_stage_drops_or_redacts_only_expected_rows(spark, planted):
    docs = spark.read.parquet(f"{planted}/documents.parquet")
    affected_ids_by_stage = [set(range(100, 111)), {200, 201}, {300}, {400}]
    for (_, stage), expected_ids in zip(corpus_pipeline.STAGES, affected_ids_by_stage):
        assert collect_rows(stage(spark, docs.limit(0), planted)) == []
        result_df = materialize(stage(spark, docs, planted))
        assert result_df.dtypes == docs.dtypes
        rows = collect_and_check_columns(result_df)
        assert {
            row["doc_id"] for row in collect_and_check_columns(docs) if row not in rows
        } == expected_ids
        docs = result_df
    text = f"{generate_text(400)} [EMAIL]"
    assert collect_rows(docs.where("doc_id = 400").select("text", "n_chars")) == [
        (text, len(text))
    ]
    assert (
        collect_rows(corpus_pipeline.encode_tokens(spark, docs.limit(0), planted)) == []
    )


def test_pipeline_outputs_token_ids_of_cleaned_texts(spark, planted):
    rows = collect_and_check_columns(corpus_pipeline.run(spark, planted))
    texts = {n: generate_text(n) for n in range(100)} | {
        202: generate_text(110),
        203: "",
        204: "",
    }
    texts |= {400: f"{generate_text(400)} [EMAIL]", None: generate_text(500)}
    encode = build_tiktoken_encoder(read_ranks(get_tokenizer_path(BYTE_VOCABULARY)))
    assert len(rows) == len(texts) and all(row["round_trip"] for row in rows)
    assert all(row["token_ids"] == encode(texts[row["doc_id"]]) for row in rows)
