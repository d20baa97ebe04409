"""Reports on the catalogue, members, staff, branches and overdue loans.

Every report takes a session and a `source`: a directory of Parquet tables, a warehouse or `Tables`.
A persisted report is written to a new table of the same name in `namespace`, which is created at
`output`. A new namespace and location are used by default. Writing the same report twice to one
namespace raises an error.
"""
