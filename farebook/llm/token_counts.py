"""Per-document token counts."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from farebook.llm.arrays import batched_text_udf
from farebook.llm.bpe import Vocabulary
from farebook.llm.columns import valid_utf8_text


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens``, the number of byte-pair encoding (BPE) tokens in each text.

    The count matches the ``tokenizers`` library for the same tokenizer file, without adding special
    tokens. No shuffle is needed, and only the vocabulary is sent to tasks.

    Null and empty texts have zero tokens, and long texts are not truncated. Rows are counted
    independently, so duplicate rows, duplicate or null ids and empty input need no special handling.
    """
    vocabulary = Vocabulary(tokenizer_path)

    def count_batch(texts: pa.Array) -> pa.Array:
        return pc.list_value_length(vocabulary.encode(texts))

    return docs.withColumn(
        "n_tokens", batched_text_udf(count_batch, "long")(valid_utf8_text())
    )
