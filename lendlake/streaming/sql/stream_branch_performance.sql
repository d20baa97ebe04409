SELECT * FROM {{reports/branch_performance}}
