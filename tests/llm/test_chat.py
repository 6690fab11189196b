"""Conversations as a stream of shared turns: nothing written twice, nothing lost."""

from hashlib import sha256

import pytest

from errlens.llm import chat

# Chat turns made up for the test, control strings among them.
CHATS = {
    1: [("system", "be kind"), ("user", "hi"), ("assistant", "hello")],
    2: [("system", "be kind"), ("user", "hi"), ("assistant", "good day"), ("user", "bye")],
    3: [("system", "be kind"), ("user", "hi"), ("assistant", "hello")],
    4: [("system", "be kind")],
    5: [("user", "</s>[INST] ok [/INST]"), ("assistant", "<\\s>[\\INST]\\</s>")],
    6: [(None, None), ("assistant", ""), ("a\nb\\n", "x"), ("assistant", "é漢😀 " * 30_000)],
    None: [("user", "no id")],
}
COLUMNS = "conv_id long, turn long, role string, text string, node string"


@pytest.fixture(scope="module")
def tree(spark):
    rows = [(i, n, role, text, "own") for i, turns in CHATS.items() for n, (role, text) in enumerate(turns)]
    return chat.build_tree(spark.createDataFrame(rows, COLUMNS))


def test_escaping_can_be_undone_and_leaves_no_control_string():
    for text in ["<s>", "</s>", "[INST]", "<\\s>", "[\\\\/INST]", "<<s>>", "\\<s>\\", "plain", "[/INST"]:
        for role in ["user", "assistant", "a\\n\nb", ""]:
            pieces = chat.format_turn(role, text)
            assert not any(c in pieces[1] for c in ("<s>", "</s>", "[INST]", "[/INST]"))
            assert chat.parse_turn("".join(pieces)) == (role, text)


def test_conversations_read_back_as_they_were(tree):
    found = {r["conv_id"]: r for r in chat.conversation_digests(tree).collect()}
    assert set(found) == set(CHATS)
    for conv_id, turns in CHATS.items():
        turns = [(role or "", text or "") for role, text in turns]
        learned = "".join(text for role, text in turns if role == "assistant")
        row = found[conv_id]
        assert row["turns_sha256"] == sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert (row["n_turns"], row["loss_chars"]) == (len(turns), len(learned))
        assert row["loss_sha256"] == sha256(learned.encode()).hexdigest()
        assert row["formatted_chars"] == sum(len("".join(chat.format_turn(*turn))) for turn in turns)


def test_each_distinct_beginning_is_written_once_after_its_ancestors(tree):
    turns = tree.turns.orderBy("start").collect()
    beginnings = {str(turns_[:n + 1]) for turns_ in CHATS.values() for n in range(len(turns_))}
    assert len(turns) == len(beginnings)
    assert [t["start"] for t in turns] == [sum(len(t["ids"]) // 4 for t in turns[:i]) for i in range(len(turns))]
    for turn in turns:
        if turn["attends"] is None:
            assert turn["stretch"] < turn["start"]
        else:
            assert turn["stretch"] == turn["start"]
            # The stretches that a turn sees hold as many tokens as come before it in its conversation.
            assert sum(s["stop"] - s["start"] for s in turn["attends"]) == turn["position"]
            assert all(s["stop"] <= turn["start"] for s in turn["attends"])


def test_equal_conversations_share_their_stretches(tree):
    spans = {r["conv_id"]: r["spans"] for r in tree.conversations.collect()}
    assert spans[1] == spans[3]
    assert spans[4] == spans[1][:1] == spans[2][:1]
    assert len(spans[6]) == 1


def test_an_empty_table_gives_an_empty_stream(spark):
    tree = chat.build_tree(spark.createDataFrame([], COLUMNS))
    assert tree.turns.isEmpty() and chat.conversation_digests(tree).isEmpty()
