import base64
import gc
import os
import random
import weakref

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from cinestat.llm.bpe import SPLIT, Codec, _codec, decode, encode
from cinestat.llm.queries import RANK_FILE


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


def test_ids_equal_another_implementation(ranks):
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    other, own, rng = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=table, special_tokens={}), Codec(ranks), random.Random(3)
    letters = [chr(i) for i in range(0x3100)] + list(" \n\t\r\x1c\x1f\x85\xa0　'sdtm  aaa11!!😀") * 300
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 14))) for _ in range(4000)]
    texts += ["".join(rng.choice("aabbt heh") for _ in range(40)) for _ in range(2000)]
    for text, ids in zip(texts, own.encode(texts)):
        assert ids.tolist() == other.encode_ordinary(text)
        assert own.decode(ids) == text.encode()


def test_round_trip_of_odd_rows(spark, ranks):
    texts = [None, "", "plain words", "héé 😀😀 <|endoftext|>", " \n ", "long " * 500_000, "x" * 20_000]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id int, text string, decoded string")
    found = decode(encode(docs, ranks, offsets=True), ranks)
    assert found.where(~F.col("decoded").eqNullSafe(F.coalesce("text", F.lit("")).cast("binary"))).count() == 0
    rows = {r.doc_id: r for r in found.where("doc_id < 5").collect()}
    assert rows[0].tokens == rows[1].tokens == b"" and rows[0].token_starts == []
    # Emoji are split between tokens, which then begin in the same character.
    starts = rows[3].token_starts
    assert starts == sorted(starts) and {4, 5} <= set(starts) and len(np.frombuffer(rows[3].tokens, "<u4")) == len(starts)
    assert decode(encode(docs.limit(0), ranks), ranks).count() == 0


def test_codec_goes_with_its_broadcast(spark):
    ranks = spark.sparkContext.broadcast(b"YQ== 0\nYg== 1\nYWI= 2")
    codec = weakref.ref(_codec(ranks))
    assert _codec(ranks) is codec() and codec().encode(["ab b"])[0].tolist()[0] == 2
    del ranks
    gc.collect()
    assert codec() is None
