import pytest
from weft.functions.snowball import snowball_stem

PORTER = [
    ("caresses", "caress"), ("ponies", "poni"), ("running", "run"), ("day", "dai"),
    ("dying", "dy"), ("generously", "gener"), ("ties", "ti"), ("cats", "cat"), ("feed", "feed"),
    ("agreed", "agre"), ("hopping", "hop"), ("hoping", "hope"), ("relational", "relat"),
    ("conditional", "condit"), ("digitizer", "digit"), ("sensibiliti", "sensibl"),
    ("archaeology", "archaeolog"), ("controll", "control"), ("news", "new"), ("is", "is"),
    ("a", "a"), ("ailhål", "ailhål"), ("bacértglen1684", "bacértglen1684"),
]

SNOWBALL = [
    ("caresses", "caress"), ("ponies", "poni"), ("running", "run"), ("day", "day"),
    ("dying", "die"), ("generously", "generous"), ("ties", "tie"), ("cries", "cri"),
    ("gaps", "gap"), ("kiwis", "kiwi"), ("hoping", "hope"), ("news", "news"), ("skies", "sky"),
    ("communism", "communism"), ("generalization", "general"), ("formative", "format"),
    ("cats", "cat"), ("agreed", "agre"), ("knackeries", "knackeri"),
]


@pytest.mark.parametrize("word,stem", SNOWBALL)
def test_snowball(word, stem):
    assert snowball_stem(word) == stem
