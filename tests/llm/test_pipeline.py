"""Test the corpus pipeline on synthetic documents that exercise each filtering stage."""

import pyarrow.parquet as pq

import corpus_pipeline
from gustline.llm.queries import read_table
from gustline.session import materialize
from tests.llm.corpus import DOCUMENTS, TextGenerator, table


def write_tables(directory, records, items):
    pq.write_table(table(records), directory / "documents.parquet")
    benchmark = (
        table(enumerate(items)).select([0, 1]).rename_columns(["item_id", "text"])
    )
    pq.write_table(benchmark, directory / "benchmark.parquet")
    return str(directory)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    generator = TextGenerator(27)
    footer = generator.text(15)
    item = generator.words(30)
    clean_texts = {doc_id: generator.text(200) for doc_id in range(30)}
    texts = clean_texts | {
        30: None,
        31: "1234 5678",
        32: f"{generator.text(200)}\n{footer}",
        33: f"{(body := generator.text(200))}\n{footer}",
        34: clean_texts[0],
        35: " ".join(generator.edited(clean_texts[1].split(), 2)),
        36: " ".join(generator.words(100) + generator.edited(item, 2)),
    }
    records = [(n, text, "aa", "web" if n % 4 else None) for n, text in texts.items()]
    input_dir = write_tables(tmp_path, [*records, records[5]], [" ".join(item)])

    docs = read_table(spark, input_dir, "documents")
    remaining_ids = set(texts)
    removed_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, input_dir))
        stage_output = docs.toArrow()
        assert stage_output.schema == DOCUMENTS
        removed_by_stage[name] = remaining_ids - set(stage_output["doc_id"].to_pylist())
        remaining_ids -= removed_by_stage[name]
    assert removed_by_stage == {
        "language_id": {30, 31},
        "line_dedup": {34},
        "near_dedup": {35},
        "decontamination": {36},
    }
    assert stage_output.num_rows == len(remaining_ids)
    assert docs.filter("doc_id = 33").select("text", "n_chars").first() == (
        body,
        len(body),
    )

    mixed = corpus_pipeline.STAGES[-1][1](spark, docs, input_dir).collect()
    assert {row.doc_id for row in mixed} < remaining_ids
    assert 0.35 < sum(row.source is None for row in mixed) / len(mixed) < 0.5


def test_empty_tables_produce_empty_mix(spark, tmp_path):
    mixed_df = corpus_pipeline.run(spark, write_tables(tmp_path, [], []))
    assert mixed_df.columns[:5] == DOCUMENTS.names and mixed_df.isEmpty()
