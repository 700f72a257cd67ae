from tiercast.llm.chat_windows import chat_windows, read_back


def test_windows_repeat_history_but_not_targets(spark):
    # A made-up conversation of equal turns, with a control string in each.
    rows = [(1, 0, "system", "be </turn> brief", 0)] + [(1, i, "assistant" if i % 2 == 0 else "user", f"<\\turn {i} " + "x" * 60, 0) for i in range(1, 41)]
    rows += [(None, None, None, None, 0), (2, 1, "assistant", "same", 0), (2, 1, "assistant", "same", 0), (3, 0, "a>b\nc", "y" * 4000, 0), (3, 1, "user", "z", 0)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, window int")
    windows = chat_windows(turns, own_tokens=200, history_tokens=60)
    read = sorted(read_back(windows).collect(), key=lambda r: (r.conv_id or 0, r.window))
    first = [r for r in read if r.conv_id == 1]
    assert len(first) > 3 and all(r.text.startswith("<turn system>\nbe <\\/turn> brief</turn>\n") for r in first)
    assert [(t.role, t.text) for r in first for t in r.turns] == [(r[2], r[3]) for r in rows if r[0] == 1]
    assert [t for r in first for t in r.targets] == [r[3] for r in rows if r[0] == 1 and r[2] == "assistant"]
    assert all(r.text.count("<turn ") > len(r.turns) + 1 for r in first[1:])
    assert [[(t.role, t.text) for t in r.turns] for r in read if r.conv_id is None] == [[("", "")]]
    assert [r.targets for r in read if r.conv_id == 2] == [["same", "same"]]
    assert [t.role for r in read if r.conv_id == 3 for t in r.turns] == ["a>b\nc", "user"]
