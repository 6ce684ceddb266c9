"""English word lists used to identify the parameter tokens (slots) in a question."""

# Spelled-out numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time and currency with a regular -s plural.
_SINGULAR_UNITS = """
    millimeter centimeter meter metre kilometer kilometre yard mile
    milligram gram kilogram ton tonne ounce pound
    milliliter liter litre pint quart gallon cup
    second minute hour day week month year
    cent dollar euro degree
""".split()

# The units above and their plurals, plus irregular forms, abbreviations and symbols.
UNITS = [
    *_SINGULAR_UNITS,
    *(f"{unit}s" for unit in _SINGULAR_UNITS),
    *"inch inches foot feet mm cm m km ft mg g kg oz lb lbs ml l mph percent % $ € £ ¥".split(),
]

# Words that are capitalised because they start a sentence, not because they are proper nouns.
SENTENCE_STARTERS = """
    a after all an and as assume at before but by calculate compute determine during each every
    find first for from given he her his how if in is it its let now of on she since so solve some
    suppose that the their then there these they this to we what when where which while who why
    with you
""".split()
