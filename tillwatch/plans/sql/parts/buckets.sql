SELECT if(n <= 10, printf('%.1f', n / 10), '+Inf') AS bucket, n / 10 AS bound
FROM range(1, 12) AS t (n)
