"""Operators for preparing language-model training data.

Each module holds one operator with its general interface and the query that
applies it to a folder of tables. Nothing else in the library imports this
package.
"""
