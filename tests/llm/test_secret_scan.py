"""All keys, tokens and credentials here are made up for the tests."""

import base64
import json
import random
import re

from tweetlab.llm.secret_scan import find_secrets, is_private_key, redact_secrets, scan_secrets


def der(tag, body):
    size = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2, "big")
    return bytes([tag]) + size + body


RSA = der(0x30, der(2, b"\0") + b"".join(der(2, bytes([171]) * 20) for _ in range(8)))
TOKEN = ".".join(base64.urlsafe_b64encode(x).decode().rstrip("=") for x in (
    json.dumps({"alg": "HS256", "typ": "JWT"}).encode(), b'{"sub":"nobody"}', b"0123456789abcdef"))


def test_structure_decides():
    assert is_private_key(RSA)
    assert not is_private_key(RSA[:-1]) and not is_private_key(RSA + b"\0") and not is_private_key(b"")
    encoded = base64.b64encode(RSA).decode()
    kinds = lambda t: [k for *_, k in find_secrets(t.encode())]
    assert kinds(f"x {encoded} y") == ["key"]
    assert kinds(f"é {RSA.hex().upper()} y") == ["key"]
    assert kinds(f"-----BEGIN RSA PRIVATE KEY-----\n{encoded[:64]}\n{encoded[64:]}\n-----END RSA PRIVATE KEY-----") == ["key"]
    assert kinds(f"see {TOKEN}.") == ["signed_token"]
    assert kinds("x " + base64.b64encode(b"no key at all, only words in a row here").decode()) == []


def armoured(body, headers=()):
    lines = [body[i:i + 64] for i in range(0, len(body), 64)]
    return "\n".join(["-----BEGIN RSA PRIVATE KEY-----", *headers, *lines, "-----END RSA PRIVATE KEY-----", ""])


def test_armoured_keys_in_strings_and_with_headers():
    encoded, noise = (base64.b64encode(x).decode() for x in (RSA, random.Random(2).randbytes(160)))
    encrypted = armoured(noise, ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,00112233445566778899AABBCCDDEEFF", ""])
    for key in (armoured(encoded), armoured(encoded, ["Comment: my-own key", ""]), encrypted):
        in_json = json.dumps({"id": 1, "private_key": key})
        joined = " +\n    ".join(json.dumps(line + "\n") for line in key.splitlines())
        forms = [key, key.replace("\n", "\r\n"), key.replace("\n", "\n    "), in_json, json.dumps(in_json),
                 in_json.replace("/", "\\/").replace("=", "\\u003d"), joined]
        for text in forms:
            text = f"é {text} end"
            spans = [s for s in find_secrets(text.encode()) if s[2] == "key"]
            assert spans == [(text.index("-----BEGIN"), text.rindex("KEY-----") + 8, "key")], text
    assert find_secrets(json.dumps(armoured(noise)).encode()) == []
    assert find_secrets(json.dumps(armoured(noise, ["Comment: x", ""])).encode()) == []


def test_unfinished_armour_takes_linear_time():
    for part in ("-----BEGIN PRIVATE KEY----- A:", "-----BEGIN PRIVATE KEY-----\\n", '-----BEGIN PRIVATE KEY-----"' + " " * 50):
        assert find_secrets(part.encode() * 20_000) == []
    assert find_secrets(b"-----BEGIN PRIVATE KEY-----" + b'" ' * 200_000 + b"\\" * 200_000) == []


def plain_patterns(text):
    shapes = (("assign", r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
              ("access", r"AKIA[A-Z0-9]+", 0, 16), ("hex", r"[0-9a-f]+", 0, 32))
    found = [(m.start(), i, m.end(), k) for i, (k, p, g, least) in enumerate(shapes)
             for m in re.finditer(p, text) if len(m[g]) >= least]
    return [(a, b, k) for a, _, b, k in sorted(found)]


def test_shapes_equal_plain_patterns_on_random_texts():
    rng = random.Random(3)
    parts = ["token", "TOKEN", "api_key", "ApiKey", "passwd", " ", " = ", ":", "'", '"', "abcdefgh", "short", "é", "K",
             "AKIA", "ABCDEFGH1234", "0123456789abcdef", "secret", "=", "\n", "x"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 14)))
        got = [s for s in find_secrets(text.encode()) if s[2] in ("assign", "access", "hex")]
        assert got == plain_patterns(text), text


def test_rows_and_redaction(spark):
    rows = [(1, "é token = 'abcdefgh12' end", "s"), (2, None, "s"), (3, "", "s"), (3, "", "s"), (4, "plain", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, SECRETS string")
    got = {r.doc_id: [tuple(s) for s in r.secrets] for r in scan_secrets(docs).collect()}
    assert got == {1: [(2, 21, "assign")], 2: [], 3: [], 4: []}
    clean = redact_secrets(docs)
    assert clean.columns == docs.columns
    assert sorted((r.doc_id, r.text or "") for r in clean.collect()) == [
        (1, "é [secret]' end"), (2, ""), (3, ""), (3, ""), (4, "plain")]
    assert scan_secrets(docs.limit(0)).count() == 0
