"""The corpus pipeline on small tables: what must go is gone, and every other document is packed whole.

All texts are made up for the test.
"""

from __future__ import annotations

import os

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tributary.llm.tokens import read_tokenizer
from tributary.session import work_dir


def test_only_unwanted_documents_go(spark):
    rng = np.random.default_rng(21)

    def text(n: int) -> list[str]:
        return [f"w{x}" for x in rng.integers(0, 4000, n)]

    item, shared = text(30), "a sentence that several of the documents hold"
    texts = {i: " ".join(text(int(rng.integers(20, 300)))) for i in range(300)}
    toxic = {i for i in texts if i % 6 == 5}
    texts |= {i: f"{texts[i]} you blurgh" for i in toxic}
    copies = {1000 + i: f"{texts[i]} end" for i in range(0, 60, 6)}
    leaks = {2000 + i: " ".join(text(40) + item + text(40)) for i in range(5)}
    with_line = {3000 + i: " ".join(text(50)) + "\n" + shared for i in range(4)}
    every = texts | copies | leaks | with_line | {4000: None, 4001: ""}
    root = work_dir(spark, "pipeline-tables")
    spark.createDataFrame([(i, t, "en", "s") for i, t in every.items()], "doc_id long, text string, lang string, source string") \
        .write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, int(i in toxic)) for i in texts], "doc_id long, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, " ".join(item))], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")

    pieces = corpus_pipeline.run(spark, root).toPandas().sort_values(["doc_id", "start"])
    expected = {i: t for i, t in every.items() if i not in toxic and i not in copies and i not in leaks}
    expected |= {i: with_line[i].split("\n")[0] for i in list(with_line)[:-1]}
    library = Tokenizer.from_str(read_tokenizer(os.environ["TOKENIZER_DIR"]).decode())
    found = {i: b"".join(g.ids) for i, g in pieces.groupby("doc_id")}
    assert found.keys() == expected.keys()
    for i, t in expected.items():
        assert found[i] == np.array([*library.encode(t or "", add_special_tokens=False).ids, 0], "<u4").tobytes()
    filled = pieces.groupby("sequence_id").length.sum()
    assert filled.max() <= 1024 and (filled < 1024).sum() <= 1
