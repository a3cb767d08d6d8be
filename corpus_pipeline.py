"""Prepare a corpus for training: from raw documents to packed sequences.

`STAGES` lists the steps in order. Each takes the session, the documents its
predecessor kept and the table folder; all but the last return documents with
their columns.
"""

from studyhub.llm.common import read_corpus_table, stored
from studyhub.llm.decontamination import drop_contaminated
from studyhub.llm.language import keep_identified
from studyhub.llm.packing import default_tokenizer, pack_documents
from studyhub.llm.personal_data import mask_personal_data
from studyhub.llm.simhash import keep_one_per_group


def identify_language(spark, docs, tables_dir):
    """Drop documents whose language can't be told."""
    return keep_identified(docs)


def drop_near_duplicates(spark, docs, tables_dir):
    """Keep one document of each group of near-duplicates."""
    return keep_one_per_group(docs)


def drop_benchmark_text(spark, docs, tables_dir):
    """Drop documents that hold too much benchmark text."""
    return drop_contaminated(docs, read_corpus_table(spark, tables_dir, "benchmark"))


def mask_private_text(spark, docs, tables_dir):
    """Replace personal data in the texts by its kind."""
    return mask_personal_data(docs)


def pack(spark, docs, tables_dir):
    """Pack the texts into training sequences of tokens."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_text", drop_benchmark_text),
    ("personal_data", mask_private_text),
    ("packing", pack),
]


def run(spark, tables_dir):
    """All stages over the `documents` table; each one's result is stored before the next starts."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
