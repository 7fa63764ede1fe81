"""Operations for preparing language-model training data from a corpus.

Every module holds one operator with its own general interface, and one
function of (spark, tables) that applies it to the tables of a folder.
Operators select only the columns they name, so extra columns never clash.
"""
