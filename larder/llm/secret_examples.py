"""Labelled findings that the secret scan learns from when it is given none.

They are drawn by rules: keys, tokens and passwords of many forms on one side;
on the other what stands in their place without being one, such as settings that
are looked up, addresses, paths, versions and plain words. All are invented.
"""

from __future__ import annotations

import random
import string

HEX, BASE64 = "0123456789abcdef", string.ascii_letters + string.digits + "+/"
PLAIN = string.ascii_letters + string.digits
NAMES = ("password", "db_password", "api_key", "API_TOKEN", "client_secret", "auth", "token", "passwd", "access-key")
WORDS = ("config", "settings", "user", "account", "request", "headers", "authorization", "production", "server", "get",
         "load", "password", "secret", "value", "from", "vault", "default", "session", "database", "main", "store", "page",
         "docs", "service", "image", "update", "please", "contact", "reset", "forgotten", "required", "admin", "index")


def labelled_examples(count: int = 6000, seed: int = 3) -> list[tuple[str, str, str, float]]:
    """(value, before, after, label) of as many findings, half of them secrets."""
    draw = random.Random(seed)

    def chars(alphabet: str, low: int, high: int) -> str:
        return "".join(draw.choices(alphabet, k=draw.randint(low, high)))

    def words(joint: str, low: int, high: int) -> str:
        return joint.join(draw.choices(WORDS, k=draw.randint(low, high)))

    def digits() -> str:
        return draw.choice(["", "", str(draw.randint(0, 99))])

    def named(quote: str) -> tuple[str, str]:
        name = draw.choice([words("_", 1, 3) + "_", "", ""]) + draw.choice(NAMES) + draw.choice(["", "", "_" + words("_", 1, 7)])
        return f"{name}{draw.choice([' = ', '=', ': ', ' => '])}{quote}", quote + draw.choice(["", "\n", " " + words(" ", 1, 3)])

    def in_text() -> tuple[str, str]:
        return draw.choice([words(" ", 1, 4) + " ", "", "\n"]), draw.choice([" " + words(" ", 1, 4), "", "."])

    def key() -> str:
        return draw.choice([chars(HEX, 32, 64), chars(BASE64, 24, 88) + draw.choice(["", "=", "=="]), chars(PLAIN, 20, 48),
                            "AKIA" + chars(string.ascii_uppercase + string.digits, 16, 16), "ghp_" + chars(PLAIN, 36, 36),
                            "sk_live_" + chars(PLAIN, 24, 24), "eyJ" + ".".join(chars(PLAIN, 20, 60) for _ in range(3))])

    def secret() -> tuple[str, str, str]:
        kind = draw.randrange(5)
        if kind == 0:
            lines = "\n".join(chars(BASE64, 64, 64) for _ in range(draw.randint(2, 24)))
            return (f"-----BEGIN PRIVATE KEY-----\n{lines}\n-----END PRIVATE KEY-----", *in_text())
        if kind == 1:
            password = draw.choice(WORDS) + chars(string.digits + "!#$%&*", 0, 4)
            return (password, *named(draw.choice("\"'")))
        if kind == 2:
            password = chars(string.ascii_lowercase, 2, 6) + chars(string.digits + "!#$%&*", 1, 4) + chars(string.ascii_letters, 0, 4)
            return (password, *named(draw.choice(["", "\"", "'"])))
        if kind == 3:
            return (key(), *draw.choice([in_text(), ("Authorization: Bearer ", "\n")]))
        return (key(), *named(draw.choice(["", "\"", "'"])))

    def other() -> tuple[str, str, str]:
        kind = draw.randrange(7)
        address = f"{words('-', 1, 2)}{digits()}.{draw.choice(WORDS)}.{draw.choice(['com', 'org', 'net'])}"
        path = f"/{words('/', 1, 4)}{digits()}"
        if kind == 0:  # looked up, not written down
            return (words(draw.choice("._"), 2, 5) + digits(), *named(""))
        if kind == 1:
            return (f"https://{address}{path}", *draw.choice([named(""), named("\""), in_text()]))
        if kind == 2:  # prose after a name
            return draw.choice(WORDS), f"{draw.choice(NAMES)}: ", " " + words(" ", 1, 4)
        if kind == 3:
            return (draw.choice([address + path, address, f"{words('.', 1, 2)}{digits()}/{address}"]), *in_text())
        if kind == 4:
            return f"{address}{draw.choice(['', path])}", f"{words('.', 1, 2)}@", draw.choice([" ", ".", " or " + words(" ", 1, 2)])
        if kind == 5:  # numbers of orders, cards and calls
            return (chars(string.digits, 16, 24), *in_text())
        return (draw.choice([words(draw.choice("-_."), 3, 6) + "-" + ".".join(str(draw.randint(0, 30)) for _ in range(3)),
                             f"20{draw.randint(10, 30)}-0{draw.randint(1, 9)}-{draw.randint(10, 28)}T10:{draw.randint(10, 59)}",
                             path * 2 + ".txt"]), *in_text())

    return [(*(secret() if i % 2 else other()), float(i % 2)) for i in range(count)]
