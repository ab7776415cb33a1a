SELECT article, arg_max(target, row_no) AS target FROM $substitution_entries GROUP BY article
