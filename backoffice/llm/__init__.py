"""Operations on text corpora for language-model training data.

Each module holds one operation as a function over DataFrames and a
``run_<name>(spark, source_dir)`` job that applies it to a whole table.
"""
