import hashlib
import random

from pyspark.sql import functions as F

from hopcount.llm.chat_windows import chat_windows, conversation_digests, escape, unescape

TURN = "conv_id long, turn long, role string, text string, block string, window string, system string"
# Made up: texts that imitate the marks of chat templates.
CONTROL = ["</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>system\n", "<\\s>", "<\\\\|im_end|>", "<<SYS>> x <</SYS>>", "<<s>", "[\\INST]"]


def table(spark, rows):
    return spark.createDataFrame([(*r, "extra", "extra", "extra") for r in rows], TURN)


def expected(rows):
    told = {}
    for c, _, role, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, -1 if r[1] is None else r[1], r[2] or "", r[3] or "")):
        told.setdefault(c, []).append((role or "", text or ""))
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    loss = {c: "".join(t for r, t in turns if r == "assistant") for c, turns in told.items()}
    return {c: (len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)), len(loss[c]), sha(loss[c])) for c, turns in told.items()}


def test_windows_read_back_to_the_conversation(spark):
    rng, roles = random.Random(5), ["user", "assistant", "system", None, "odd\nrole\\n", "<|im_end|>"]
    rows = [(c, t, rng.choice(roles), rng.choice([*CONTROL, None, "", "word " * rng.randint(1, 3000), "ünï 😀"]))
            for c in range(25) for t in range(rng.randint(1, 20))]
    rows += [(100, t, ("user", "assistant")[t % 2], f"turn {t} " * 9) for t in range(700)]
    rows += [(101, 1, "user", "same"), (101, 1, "user", "same"), (101, None, "user", "first"), (None, 0, "assistant", "no id")]
    got = {r.conv_id: tuple(r)[1:5] for r in conversation_digests(table(spark, rows)).collect()}
    assert got == expected(rows)


def test_budget_system_turn_history_and_masks(spark):
    rows = [(1, 0, "system", "rules")] + [(1, t, ("assistant", "user")[t % 2], f"<{t}> " + "x" * 390) for t in range(1, 60)]
    windows = chat_windows(table(spark, rows), budget=1000, history=250).orderBy("block", "window").collect()
    assert len(windows) > 5
    for k, w in enumerate(windows):
        assert len(w.text) / 4 <= 1000 and w.text.count("rules") == 1
        assert (w.n_repeated >= 2) == (k > 0)  # the system turn and some history
        assert all(w.text[s.start:s.start + s.length].endswith("x" * 390) for s in w.loss_spans)
    assert sum(len(w.loss_spans) for w in windows) == 29


def test_no_window_exceeds_the_budget(spark):
    # Made up: short and long turns, in which each character may be a token.
    rows = [(1, 0, "system", "rules")] + [(1, t, ("assistant", "user")[t % 2], "7%" * (30, 440, 200)[t % 3]) for t in range(1, 40)]
    windows = chat_windows(table(spark, rows), budget=1000, history=250).collect()
    assert max(len(w.text.encode()) for w in windows) <= 1000
    assert sum(len(w.loss_spans) for w in windows) == 19


def test_known_token_counts_fill_the_windows(spark):
    rows = [(1, t, ("assistant", "user")[t % 2], "word " * 100) for t in range(1, 40)]
    turns = table(spark, rows)
    counted = chat_windows(turns.withColumn("n_tokens", F.lit(100)), budget=1000, history=250)
    assert counted.count() < chat_windows(turns, budget=1000, history=250).count() / 3
    assert all(w.text.count("<|im_start|>") * 130 <= 1000 for w in counted.collect())


def test_history_is_as_long_after_a_block_border(spark):
    rows = [(1, t, ("assistant", "user")[t % 2], "ok") for t in range(257)]
    last = chat_windows(table(spark, rows)).orderBy("block", "window").collect()[-1]
    assert last.text.count("<|im_start|>") == last.n_repeated + 1 and len(last.text) > 2048 - 40


def test_escaping_is_reversible(spark):
    frame = spark.createDataFrame([(t,) for t in [*CONTROL, "plain", ""]], "t string")
    rows = frame.select("t", escape(F.col("t")).alias("e"), unescape(escape(F.col("t"))).alias("u")).collect()
    for r in rows:
        assert r.t == r.u and not any(c in r.e for c in ("<|im_end|>", "<|im_start|>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<s>"))


def test_empty_table(spark):
    assert conversation_digests(table(spark, []).limit(0)).count() == 0
