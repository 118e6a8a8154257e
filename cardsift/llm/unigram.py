"""A word-unigram model with additive smoothing, used as a baseline for stronger language models."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, log10

from cardsift.llm import arrays
from cardsift.llm.corpus import stored_result
from cardsift.llm.token_tables import TokenBlocks

# Words are counted by their 64-bit hashes; this value represents the end-of-sequence (EOS) token.
_EOS_TOKEN = 0


@stored_result
def score_unigrams(
    docs: DataFrame, training: Column, smoothing: float = 0.5
) -> DataFrame:
    """Score each document, returning ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score``.

    The model is fit on the documents that satisfy the ``training`` predicate.
    Tokens are the ASCII-lowercased words plus one EOS token; null or empty text has only the EOS token.
    With N training tokens, vocabulary size V and smoothing s, a token seen c times has probability
    (c + s) / (N + s (V + 1)) and counts as known if c > 0. The score is the sum of the log10 probabilities,
    or 0 if there is no training data.
    """
    blocks = TokenBlocks(docs, training, _tokenize_words)
    counts = blocks.counts().filter("n > 0")
    n_train_tokens, vocab_size = counts.agg(
        coalesce(F.sum("n"), lit(0)), count("*")
    ).first()
    oov_log_prob = math.log10(
        smoothing / (n_train_tokens + smoothing * (vocab_size + 1))
    )
    token_values = counts.select(
        "token", lit(1.0).alias("known"), log10(1 + col("n") / smoothing).alias("gain")
    )
    return blocks.sum_by_document(token_values).select(
        "doc_id",
        "n_tokens",
        col("known").cast("long").alias("n_known"),
        lit(n_train_tokens).cast("long").alias("train_tokens"),
        (col("gain") + col("n_tokens") * oov_log_prob).alias("base_score"),
    )


def _tokenize_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = arrays.tokenize_words(pc.ascii_lower(texts))
    return np.insert(
        words.hashes.view(np.int64), words.offsets[1:], _EOS_TOKEN
    ), words.offsets + np.arange(len(texts) + 1)
