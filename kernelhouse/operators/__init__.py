"""Relational building blocks: size-checked joins, dense numbering, checks, feed conforming,
kernel selection and sampling."""
