"""Rules on whole texts, and a network that learns from them."""

import random
import re
import string

from tickertape.llm.secrets import fit_network, rule_spans, scan_secrets


def plain_rules(text):
    spans = []
    for m in re.finditer(r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text):
        if len(m[2]) >= 12:
            spans.append((m.start(), 0, m.end()))
    spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    return sorted(spans + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16])


def test_rules_equal_their_statement():
    """The texts are random pieces of made-up credentials."""
    r = random.Random(2)
    pieces = ["password", "PassWd", "secret", "api_key", "ApiKey", "token", "toKen", "ſecret", ": ", "=", '"', "'", " ", "\n", "é", "𝛼", "AKIA"]
    for _ in range(4000):
        parts = [r.choice(pieces) if r.random() < 0.7 else "".join(r.choices("abcdef0189", k=r.randrange(20))) + "".join(r.choices("AKI9Z.", k=r.randrange(16))) for _ in range(12)]
        assert rule_spans("".join(parts)) == plain_rules("".join(parts))


def made_up_documents():
    """Words, invented credentials under known names and unknown ones, and harmless long strings."""
    r = random.Random(3)
    key = lambda n: "".join(r.choices(string.ascii_letters + string.digits, k=n))
    rows = []
    for i in range(600):
        words = [f"word{r.choice('abcdefgh')}" for _ in range(30)]
        words.insert(9, [f"password={key(24)}", f"token: {key(30)}", f"section-{r.randrange(99)}-of-the-manual", f"pass_phrase={key(28)}"][i % 4])
        rows.append((i, " ".join(words), "x"))
    return rows + [(601, None, "x"), (602, "", "x"), (None, "x" * 100_000, "x")]


def test_network_adds_findings_and_redaction_removes_them(spark):
    docs = spark.createDataFrame(made_up_documents(), "doc_id long, text string, _secrets string")
    network = fit_network(docs.where("doc_id % 4 < 3"))
    out = {x["doc_id"]: x for x in scan_secrets(docs, network).collect()}
    kinds = {i: {s["kind"] for s in x["_secrets"]} for i, x in out.items()}
    assert len(out) == 603
    assert all("assign" in kinds[i] for i in range(600) if i % 4 < 2)
    assert sum(bool(kinds[i]) for i in range(2, 600, 4)) <= 3
    assert sum("network" in kinds[i] for i in range(3, 600, 4)) >= 140
    for x in scan_secrets(docs, network, redact=True).where("doc_id is not null").collect():
        old = out[x["doc_id"]]
        assert (x["text"] == old["text"]) == (not old["_secrets"])
        assert all(old["text"][s["start"] : s["end"]] not in x["text"] for s in old["_secrets"])


def test_too_few_findings_train_nothing(spark):
    docs = spark.createDataFrame([(1, "token=abcdefghijklmnop")], "doc_id long, text string")
    assert fit_network(docs) is None and scan_secrets(docs, None).first()["_secrets"][0]["end"] == 22


def test_rare_findings_in_a_large_table_train_the_network(spark):
    """One document in 5,000 holds a credential, made up from a hash for this test."""
    text = "concat(if(id % 5000 = 7, concat('password=', substr(sha2(string(id), 256), 1, 24)), 'nothing'), ' in-the-long-section-', id % 97)"
    assert fit_network(spark.range(120_000).selectExpr("id as doc_id", f"{text} as text")) is not None


def test_short_keys_and_keys_without_a_digit_are_found(spark):
    """Keys under a name the rules do not know, made up for this test, between harmless words of the same lengths."""
    r = random.Random(4)
    key = lambda letters, n: "".join(r.choices(letters, k=n))
    keys = [key(string.ascii_letters + string.digits, r.randrange(12, 16)) for _ in range(100)] + [key(string.ascii_letters, r.randrange(16, 28)) for _ in range(100)]
    words = ["international", "configuration", "understanding", "Notwithstanding", "responsibilities", "well-established"]
    texts = [f"the {r.choice(words)} of phrase: {k} and {r.choice(words)} again" for k in keys]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    taught = [(i, f"the {r.choice(words)} number {i} password={key(string.ascii_letters + string.digits, 24)} and {r.choice(words)}") for i in range(300)]
    network = fit_network(spark.createDataFrame(taught, "doc_id long, text string"))
    found = [(r["text"][s["start"] : s["end"]], r["doc_id"]) for r in scan_secrets(docs, network).collect() for s in r["_secrets"]]
    assert sum(k == keys[i] for k, i in found) >= 190
    assert sum(k != keys[i] for k, i in found) <= 4


def test_secrets_behind_long_names_are_found(spark):
    """Keys behind a name of over 40 characters in the same string, made up for this test."""
    r = random.Random(6)
    key = lambda: "".join(r.choices(string.ascii_letters + string.digits, k=24))
    name = "SPRING_DATASOURCE_HIKARI_DATA_SOURCE_PROPERTIES_PHRASE="
    rows = [(i, f"word {name}{key() if i % 2 else f'section-{i}-of-the-manual'} word") for i in range(200)]
    known = [(i, f"word password={key()} word") for i in range(200, 400)]
    network = fit_network(spark.createDataFrame(rows[::2] + known, "doc_id long, text string"))
    found = {x["doc_id"]: x["_secrets"] for x in scan_secrets(spark.createDataFrame(rows, "doc_id long, text string"), network).collect()}
    assert sum(bool(found[i]) for i in range(1, 200, 2)) - sum(bool(found[i]) for i in range(0, 200, 2)) >= 90


def test_harmless_strings_count_wherever_they_stand(spark):
    """Three long texts with credentials made up for this test hold enough harmless strings between them."""
    texts = [" ".join(f"password={i:02x}{k:02x}0123456789abcdef section-{i}-of-the-manual-{k}" for k in range(10)) for i in range(3)]
    assert fit_network(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")) is not None
