-- The 50 states in the order of their full names, then DC and PR.
SELECT string_split(
    'AL AK AZ AR CA CO CT DE FL GA HI ID IL IN IA KS KY LA ME MD MA MI MN MS MO MT NE NV NH NJ NM NY '
    || 'NC ND OH OK OR PA RI SC SD TN TX UT VT VA WA WV WI WY DC PR', ' ') AS codes
