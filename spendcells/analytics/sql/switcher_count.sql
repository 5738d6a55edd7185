SELECT count(*) AS customers_who_switched FROM switchers_first_last
