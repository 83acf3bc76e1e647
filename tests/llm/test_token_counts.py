"""Token counts against trying every cut of every word."""

from __future__ import annotations

import os
import random

from simgraph.llm.token_counts import SPACE, UnigramVocabulary, count_tokens, zipf_scores


def brute_force(text, scores):
    lowest = min(scores.values()) - 10

    def best(data):
        table = [(0.0, 0)]
        for end in range(1, len(data) + 1):
            options = []
            for start in range(end):
                piece = data[start:end]
                worth = max([scores[p] for p in [piece.decode(errors="replace")] if p in scores and p.encode() == piece] + [lowest] * (end - start == 1), default=None)
                if worth is not None:
                    options.append((table[start][0] + worth, table[start][1] - 1))
            table.append(max(options))
        return -table[-1][1]

    return sum(best((SPACE + w).encode()) for w in (text or "").replace("\n", " ").split(" ") if w)


def test_counts_equal_trying_every_cut(spark):
    rng = random.Random(4)
    letters = "abcé"
    pieces = {"".join(rng.choices(letters + SPACE, k=rng.randrange(1, 5))) for _ in range(60)} | set("ab")
    scores = {p: -rng.randrange(1, 64) / 8 for p in sorted(pieces)}
    texts = [" ".join("".join(rng.choices(letters + "x", k=rng.randrange(1, 14))) for _ in range(rng.randrange(30))) for _ in range(60)]
    texts += [None, "", " \n", "a", "A\na", "ab" * 500, texts[0], texts[0]]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "id long, text string, n_tokens int")
    got = count_tokens(docs, UnigramVocabulary(scores)).collect()
    assert {r.id: r.n_tokens for r in got} == {i: brute_force(t, scores) for i, t in enumerate(texts)}
    assert count_tokens(docs.limit(0), UnigramVocabulary(scores)).collect() == []


def test_public_vocabulary(spark):
    scores = zipf_scores(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = spark.createDataFrame([(1, "the house of words"), (2, "日本 xqzvk")], "id long, text string")
    got = {r.id: (r.n_words, r.n_tokens) for r in count_tokens(docs, UnigramVocabulary(scores)).collect()}
    assert got[1] == (4, 4) and got[2][0] == 2 and got[2][1] > 4
