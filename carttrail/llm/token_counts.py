"""Token counts of whole texts, without keeping the tokens.

An Arrow function returns lengths only.  Texts are cut where a cut cannot change
the tokens: before a space that follows a visible character, where every
supported byte-pair tokenizer starts a new word.  Texts are taken in batches of
about equal bytes; each batch encodes only pieces not met before, so repeated
words cost a lookup.

Defined cases: null and empty texts have no bytes and no tokens; repeated rows
are counted one by one; strings of special tokens inside a text count as the
tokenizer file's library treats them by default; other columns are ignored.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carttrail.llm.inputs import read_corpus_table, whole_text
from carttrail.llm.word_codes import slices

BATCH_BYTES = 1 << 22
MOST_KNOWN = 1 << 19  # pieces remembered before starting afresh
SAFE = re.compile(r"(?<=\S) ")
UNSAFE = re.compile(r"\s ")


def pieces(text: str) -> list[str]:
    """Cut before every space that follows a visible character; each piece but the first has lost its space."""
    return SAFE.split(text) if UNSAFE.search(text) else text.split(" ")


def token_counter(tokenizer_file: str):
    """Arrow function from text to its number of tokens.

    ``tokenizer_file`` is a ``.json`` file of the tokenizers library or a ``.model`` file of
    sentencepiece.  It is read here, once, and travels with the tasks.
    """
    with open(tokenizer_file, "rb") as file:
        content = file.read()
    sentences = tokenizer_file.endswith(".model")

    def encoder():
        if sentences:
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_proto=content)
            return lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        model = Tokenizer.from_str(content.decode())
        model.no_truncation()
        model.no_padding()
        return lambda texts: [len(x) for x in model.encode_batch_fast(texts, add_special_tokens=False)]

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lengths, known = encoder(), {}

        def total(cut: list[list[str]]) -> list[int]:
            if len(known) > MOST_KNOWN:
                known.clear()
            new = list(set().union(*cut) - known.keys())
            known.update(zip(new, lengths([" " + piece for piece in new]), strict=True))
            return [sum(map(known.__getitem__, rest)) for rest in cut]

        for texts in batches:
            totals = []
            for part in slices(texts, BATCH_BYTES):
                whole = [text or "" for text in part.to_pylist()]
                if sentences:
                    totals += lengths(whole)
                    continue
                cut = [pieces(text) for text in whole]
                first = lengths([rest.pop(0) for rest in cut])
                totals += [a + b for a, b in zip(first, total(cut), strict=True)]
            yield pa.array(totals, pa.int64())

    return count


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 512) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens``, ``over_limit``."""
    text = whole_text()
    counted = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                          token_counter(tokenizer_file)(text).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens of every text of ``documents`` with the tokenizer file in ``$TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read_corpus_table(spark, data_dir, "documents"), tokenizer_file)
