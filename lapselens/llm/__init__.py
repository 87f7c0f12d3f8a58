"""Operations that prepare text corpora for language-model training.

Each module holds one operator on DataFrames; ``jobs`` applies them to a
folder of tables with production settings.  Nothing else in the library
imports this subpackage.
"""
