"""DataFrame-to-DataFrame building blocks.

Operators take column names and know nothing about retail; the reports in
`tillroll.plans` supply the names.
"""
