"""Reference data for detecting and replacing personal names."""

# Common given names by script and gender. A name is only replaced by another from the same pool.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """alice anna barbara camille carmen charlotte claire claudia elena
        elizabeth emily emma hannah isabel jane jennifer jessica julia karen laura linda lisa lucía
        margaret maria marie mary maría monika nancy olivia patricia sabine sarah sofia sophie
        susan""",
    (
        "latin",
        "male",
    ): """andreas andrew antonio carlos charles daniel david edward françois george
        hans henry jacques james javier john joseph josé juan kevin klaus luis matthew michael
        miguel nicolas pablo paul peter pierre richard robert stefan steven thomas william
        wolfgang""",
    (
        "cyrillic",
        "female",
    ): "анна екатерина елена ирина мария наталья ольга светлана татьяна юлия",
    (
        "cyrillic",
        "male",
    ): "александр алексей андрей дмитрий иван михаил николай павел пётр сергей",
    ("hangul", "female"): "미영 민서 서연 서윤 수빈 영희 은지 지영 지은 하은",
    ("hangul", "male"): "도윤 동현 민수 민준 서준 성민 준호 지훈 철수 현우",
}

# Maps each given name to its replacement pool.
NAME_POOLS = {
    name: tuple(pool.split()) for pool in GIVEN_NAMES.values() for name in pool.split()
}

# Honorifics that precede a name.
TITLES = "Dr Frau Herr Madame Miss Mlle Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra".split()

# The most common Korean family names, one syllable each.
KOREAN_FAMILY_NAMES = "김이박최정강조윤장임한오서신권황안송전홍"

# Slavic family name suffixes that indicate gender.
GENDERED_ENDINGS = "ова ева ина ская ов ев ин ский ova eva ska ov ev ski".split()
