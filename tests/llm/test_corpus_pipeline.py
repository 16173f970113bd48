"""The whole pipeline on a small table. All texts are made up for this test."""

import random

import numpy as np

import corpus_pipeline
from fleetscope.llm.tokens import vocabulary_folder


def test_kept_documents_can_be_rebuilt_from_the_packed_ids(spark, scratch):
    from tokenizers import Tokenizer

    draw = random.Random(8)
    texts = {i: " ".join("".join(draw.choice("abdeiklmnorst") for _ in range(draw.randint(2, 8))) for _ in range(70)) for i in range(40)}
    toxic = [i for i in texts if i % 4 == 0]
    for i in toxic:
        texts[i] += " you fiend"
    rows = [(i, text, "en", "s", len(text)) for i, text in texts.items()]
    rows += [(100, texts[1], "en", "s", 1), (101, f"{texts[2]} more", "en", "s", 1), (101, "another text under that id", "en", "s", 1), (102, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, 1, int(i in toxic)) for i in texts]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")

    pieces = {}
    for row in corpus_pipeline.run(spark, scratch).collect():
        pieces.setdefault((row.doc_id, row.doc_tokens), []).append((row.start, bytes(row.ids)))
    library = Tokenizer.from_file(f"{vocabulary_folder()}/byte_bpe_50k.json")
    rebuilt = []
    for (i, _), parts in pieces.items():
        ids = np.frombuffer(b"".join(ids for _, ids in sorted(parts)), "<u4").tolist()
        assert ids.pop() == 1
        rebuilt.append((i, library.decode(ids)))
    assert sorted(rebuilt) == sorted([(i, text) for i, text in texts.items() if i not in toxic] + [(101, "another text under that id"), (102, "")])
