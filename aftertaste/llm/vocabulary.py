"""Load byte-level BPE tokenizers stored in the JSON format of the `tokenizers` library."""

import json
import os
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Validate a tokenizer file and broadcast its contents. Defaults to `DEFAULT_TOKENIZER_FILE` in `$TOKENIZER_DIR`.

    Raises ValueError if the tokenizer could produce tokens that span segment boundaries.
    """
    content = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    ).read_text(encoding="utf-8")
    config = json.loads(content)
    pre_tokenizer = config["pre_tokenizer"] or {}
    splits_at_words = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    special_tokens_valid = not any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or token["content"].split() != [token["content"]]
        for token in config["added_tokens"]
    )
    if (
        config["model"]["type"] != "BPE"
        or config["normalizer"]
        or not (splits_at_words and special_tokens_valid)
    ):
        raise ValueError(
            f"{path or DEFAULT_TOKENIZER_FILE} is no plain byte-level BPE tokenizer"
        )
    return spark.sparkContext.broadcast(content)
