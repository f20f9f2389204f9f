"""Multilingual stop word list."""

# Articles, forms of "to be", conjunctions and prepositions in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an the is are was were be and or that this it of to in on at for with as by from
    der die das den dem des ein eine ist sind und nicht sich von zu mit auf für im
    le la les un une est sont et que qui de du au en dans sur pour par avec
    el los las una es son y se su del al con por para
    """.split())
