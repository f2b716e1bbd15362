import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from larder.llm.bpe import DEFAULT_TOKENIZER, load_vocabulary
from larder.runtime import create_local_dataframe
from tests.llm.corpus import DOCS_SCHEMA, make_edge_case_rows, generate_text


@pytest.fixture(scope="session")
def sample_rows(sample_dir):
    """Return the sample documents, edge-case rows, and a text long enough to require chunking."""
    table = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    long_text = f"{generate_text(1, 33_000, 5000)}\n{generate_text(2, 100)}"
    return [
        *zip(table["doc_id"], table["text"]),
        *make_edge_case_rows(generate_text(2, 100)),
        (9100, long_text),
    ]


@pytest.fixture(scope="session")
def text_dir(spark, sample_dir, sample_rows, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("texts")
    docs = create_local_dataframe(spark, sample_rows, DOCS_SCHEMA)
    docs.repartition(3).write.parquet(f"{output_dir}/documents.parquet")
    for name in ("labels.parquet", "benchmark.parquet"):
        (output_dir / name).symlink_to(Path(sample_dir, name))
    return str(output_dir)


@pytest.fixture(scope="session")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )
