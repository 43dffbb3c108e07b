"""Labelled findings from which the secret scanner learns. All values are made up.

Each line shows where a value stands, with its kind in braces. Values of a kind are
drawn at random, so the model learns shapes and surroundings and not single values.
"""

from __future__ import annotations

import base64
import random
import re
import string

SECRETS = """
export DB_PASS={strong}
mysql -u root -p{strong} shop
pwd: {strong}
Passwort: {strong}
contraseña: {strong}
mot de passe : {strong}
login admin / {strong} works again
postgres://app:{strong}@db.internal:5432/orders
https://deploy:{strong}@git.example.org/team/app.git
Authorization: Bearer {jwt}
Authorization: Basic {base64}
curl -H "X-Auth: {base64}" https://api.example.org/v1/items
bearer {hex}
auth={hex}&user=7
client_key = "{base64}"
credentials: {base64}
signing key {hex}
private_key: {base64}
encryption key is {base64}
aws_secret {base64}
"key": "{prefixed}"
our bot uses {prefixed} for now
remote add origin https://{prefixed}@git.example.org/app.git
webhook https://hooks.example.org/services/{path}
session cookie sid={base64}
id_rsa {base64}
AccountKey={base64}==;EndpointSuffix=core.example.net
{prefixed}
{jwt}
use {jwt} to log in
sentry dsn https://{hex}@errors.example.org/12
ssh key AAAAB3NzaC1yc2E{base64}
connection string Pwd={strong};Server=db1
set the key to {strong} before you start
"""

HARMLESS = """
commit {hex} fixes the build
sha256: {hex}
md5 {hex} image.iso
checksum {hex} ok
etag "{hex}"
integrity sha512-{base64}
trace id {uuid}
request {uuid} took 12 ms
order {uuid} was shipped
see https://www.example.org/{slug} for more
https://cdn.example.org/assets/{slug}.{digits}.js
read {slug} first
file {slug}_v2.tar.gz
{slug}-2024-05-17
<img src="data:image/png;base64,{base64}">
tracking number {upper}
IBAN {upper}
ISBN {digits}-3
call +{digits} or write to info{digits}@example.org
version 1.20.3-beta.{digits}
model {upper}-XL in black
at {digits}ms the counter stood at x{digits}
2024-05-17T12:30:00.{digits}Z
the word {word} has no meaning
{word}{digits} replied to this post
docker.io/library/{slug}@sha256:{hex}
blob {hex} 1203
{word} {word} {digits}{word} {word}
{word}, {word}.{word}{digits} {word}
{word} {digits}/{digits}/{word} {word}
doi 10.1000/{slug}
gene {upper} on chromosome 7
part no. {upper} fits
color theme {slug}
block {hex} was mined
{word}.{digits}@mail.example.org
{word} {word}{word}.{digits}@post.example.com {word}
write to {word}{digits}@{word}.example.net, please
{word} mail{digits}.{word}.example.com {word}
{word} {word}.{digits}.{word} {word}
www.{word}{digits}.example.org/{word}
host-{digits}.{word}.local is down
{word}_{digits}_{word}.csv
{word}={word}{digits}
chapter{digits}.{word} {word}
"""


def _value(kind: str, rng: random.Random) -> str:
    letters, draw = string.ascii_letters + string.digits, lambda chars, least, most: "".join(rng.choices(chars, k=rng.randint(least, most)))
    if kind == "strong":
        return draw(letters + "_-.=+", 11, 24) + draw(string.digits, 1, 2)
    if kind == "hex":
        return draw("0123456789abcdef", 20, 23) if rng.random() < 0.3 else draw("0123456789ABCDEF", 32, 64)
    if kind == "base64":
        return base64.b64encode(rng.randbytes(rng.randint(15, 60))).decode()
    if kind == "jwt":
        return "eyJhbGciOi" + ".".join(draw(letters + "_-", 20, 60) for _ in range(3))
    if kind == "prefixed":
        return rng.choice(["ghp_", "sk_live_", "xoxb-", "glpat-", "npm_", "key-", "AIza"]) + draw(letters, 20, 40)
    if kind == "path":
        return f"T{draw(letters, 8, 8)}/B{draw(letters, 8, 8)}/{draw(letters, 24, 24)}"
    if kind == "uuid":
        return "-".join(draw("0123456789abcdef", n, n) for n in (8, 4, 4, 4, 12))
    if kind == "digits":
        return draw(string.digits, 4, 16)
    if kind == "upper":
        return draw(string.ascii_uppercase, 2, 4) + draw(string.digits, 10, 20)
    word = lambda: "".join(rng.choice(("ba", "ter", "on", "li", "sch", "ing", "que", "ra", "do", "en", "st")) for _ in range(rng.randint(2, 6)))
    return word() if kind == "word" else "-".join(word() for _ in range(rng.randint(2, 6))) + draw(string.digits, 1, 3)


def labelled_findings(count: int, seed: int = 3) -> list[tuple[str, list[tuple[int, int]], int]]:
    """``count`` short texts, where secrets stand in them (in half of them), and the line each is made from."""
    rng, found = random.Random(seed), []
    lines = [text.strip().split("\n") for text in (SECRETS, HARMLESS)]
    for k in range(count):
        source = rng.randrange(len(lines[k % 2]))
        text, spans = " ".join([*(_value("word", rng) for _ in range(rng.randint(0, 6))), ""]), []
        for place, part in enumerate(re.split(r"[{}]", lines[k % 2][source])):
            value = _value(part, rng) if place % 2 else part
            if place % 2 and not k % 2:
                spans.append((len(text), len(text) + len(value)))
            text += value
        found.append((" ".join([text, *(_value("word", rng) for _ in range(rng.randint(0, 6)))]), spans, source))
    return found
