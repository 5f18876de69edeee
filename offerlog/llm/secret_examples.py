"""Labelled findings that the secret scan learns from besides those of a corpus.

Every text is made up from random characters and words; none holds a real
credential.  Each kind below is one way in which a secret, or something that
looks like one, is usually written.  All candidates in a text share its label.
"""

from __future__ import annotations

import random
import string
from collections.abc import Callable

WORDS = """about access account action address after agent archive article asset author backup banner block branch browser bucket build button cache
camera center change channel client cloud cluster color column comment common config contact content control country cover create custom data database
default delete design detail device dist docker document domain download driver editor email engine error event example export feature field file filter
folder font format frame game general global graph group guide header health history home house image import index info input install item java journal
kernel language large layout learn level library light linux list local login machine main manager market master media memory message meta method mobile
model module monitor music name national network news node note number object office online open option order output package page panel paper parent
path people person phone photo player plugin point policy post power press price print private process product profile program project proxy public
python query queue random record region release remote report request research resource response result review root route sample scale school science
screen script search section server service session setting share shop simple site size social source space sport stage standard start state static
status storage store story stream string student style summer support system table target task team template test text theme thread time title tool
topic total track travel type update upload user value version video view virtual water weather window winter work world write""".split()
_PLACES = ["see {}", "it was {} before", "({})", "and then {} again", "use {} here", "{}", "'{}'", "- {}"]
_SECRET_NAMES = ["password", "PASSWORD", "db_password", "passwd", "pwd", "secret", "client_secret", "token", "auth_token", "API_KEY", "api_key", "access_key"]
_ASSIGNMENTS = ['{} = "{}"', "{}='{}'", "{}: {}", "{}={}", '"{}": "{}"', 'my {} = "{}" for now']
_HEX = "0123456789abcdef"
_MIXED = string.ascii_letters + string.digits


def labelled_texts(seed: int = 1, each: int = 120) -> list[tuple[str, bool, str]]:
    """(kind, is_secret, text): ``each`` texts of every kind, always the same for a seed."""
    pick = random.Random(seed)
    chars = lambda letters, n: "".join(pick.choices(letters, k=n))
    # Half of the words are in no dictionary but are spelt like words.
    syllables = lambda: "".join(pick.choice(["b", "c", "d", "f", "l", "m", "n", "p", "r", "s", "t", "v", "st", "tr", "pr"]) + pick.choice("aeiou")
                                + pick.choice(["", "n", "r", "s", "l"]) for _ in range(pick.randint(2, 4)))
    word = lambda: pick.choice(WORDS) if pick.random() < 0.5 else syllables()
    words = lambda by, low, high: by.join(word() for _ in range(pick.randint(low, high)))
    number = lambda: str(pick.randrange(10 ** pick.randint(1, 4)))
    place = lambda value: f"{words(' ', 1, 4)} {pick.choice(_PLACES).format(value)}"
    assigned = lambda value: f"{words(' ', 0, 3)} {pick.choice(_ASSIGNMENTS).format(pick.choice(_SECRET_NAMES), value)}"
    either = lambda value: pick.choice([place, assigned])(value)
    uuid = lambda: "-".join(chars(_HEX, n) for n in (8, 4, 4, 4, 12))
    issued = lambda: pick.choice([lambda: "AKIA" + chars(string.ascii_uppercase + string.digits, 16), lambda: "ghp_" + chars(_MIXED, 36),
                                  lambda: "glpat-" + chars(_MIXED, 20), lambda: "sk_live_" + chars(_MIXED, 24), lambda: "AIza" + chars(_MIXED + "_-", 35),
                                  lambda: f"xoxb-{chars(string.digits, 12)}-{chars(_MIXED, 24)}"])()
    secret: dict[str, Callable[[], str]] = {
        "issued key": lambda: either(issued()),
        "assigned hexadecimal": lambda: assigned(chars(_HEX, pick.choice([32, 40, 64]))),
        "random characters": lambda: either(chars(_MIXED + "+/", pick.choice([32, 40, 44, 64]))),
        "assigned letters": lambda: assigned(chars(string.ascii_lowercase, pick.randint(16, 40)) if pick.random() < 0.7 else string.ascii_lowercase + chars("abcdefgh", pick.randint(0, 9))),
        "word password": lambda: assigned(word() + number() + pick.choice(["", word(), "!", "#"])),
        "password with signs": lambda: assigned(chars(_MIXED + "!@#$%^&*?", pick.randint(8, 24)) + pick.choice("!@#$%") + chars(_MIXED, 3)),
    }
    clean: dict[str, Callable[[], str]] = {
        "digits": lambda: place(chars(string.digits, pick.randint(16, 22))),
        "commit hash": lambda: place(f"{pick.choice(['commit', 'revision', 'merged', 'fixed in', 'Merge', 'tree'])} {chars(_HEX, 40)}"),
        "checksum": lambda: place(f"{pick.choice(['sha256:', 'sha256 ', 'md5: ', 'SHA1 sum ', 'checksum ', 'digest=', 'sha256 sum: '])}{chars(_HEX, pick.choice([32, 40, 64]))}"),
        "uuid": lambda: place(pick.choice(["", "id ", "uuid=", "request "]) + uuid()),
        "path": lambda: place(f"/{words('/', 2, 4)}{number()}/{words('-', 1, 3)}"),
        "url path": lambda: place(f"https://www.{word()}.com/{words('/', 1, 2)}/{pick.randint(1990, 2030)}/{pick.randint(10, 12)}/{words('-', 2, 7)}"),
        "file name": lambda: place(f"{words(pick.choice('-_'), 2, 4)}{pick.choice('-_')}{pick.choice(['', 'v'])}{number()}{pick.choice(['.txt', '.tar.gz', '.png'])}"),
        "hyphenated words": lambda: place(f"{words('-', 1, 2)}-{number()}-{words('-', 1, 3)}"),
        "placeholder": lambda: assigned(pick.choice([word, lambda: "${" + word().upper() + "}", lambda: f"<{word()}>", lambda: f"get_{word()}()", lambda: f"your-{word()}", lambda: "None", lambda: "********"])()),
    }
    return [(kind, label, make()) for label, kinds in ((True, secret), (False, clean)) for kind, make in kinds.items() for _ in range(each)]
