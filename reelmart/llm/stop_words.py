"""Stop words for English, French, German and Spanish."""

_BY_LANGUAGE = {
    "en": """a an and are as at be been but by can for from had has have he her his i if in is it its not of on or she
        that the their there they this to was we were which will with would you""",
    "fr": """à au aux avec ce ces cette d dans de des du elle en est et il ils je l la le les mais ne nous on ou par pas
        plus pour qu que qui sa se ses son sont sur un une vous""",
    "de": """aber als am an auch auf aus bei das dass dem den der des die ein eine einem einen einer er es für hat ich
        im in ist mit nach nicht oder sich sie sind um und von war werden wie wird zu zum""",
    "es": """a al como con cuando de del el en entre era es esta este fue ha la las le lo los más me muy no o para pero
        por que se si sin sobre son su sus también un una y ya""",
}

STOP_WORDS = frozenset(
    word for words in _BY_LANGUAGE.values() for word in words.split()
)
