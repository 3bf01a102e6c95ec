SELECT unnest(names) AS table_name, source_schema
FROM (VALUES
    ('sales', ['salesorderheader', 'salesorderdetail', 'salesorderheadersalesreason', 'customer', 'creditcard',
               'personcreditcard', 'currency', 'currencyrate', 'countryregioncurrency', 'salesperson',
               'salespersonquotahistory', 'salesreason', 'salestaxrate', 'salesterritory', 'salesterritoryhistory',
               'shoppingcartitem', 'specialoffer', 'specialofferproduct', 'store']),
    ('production', ['product', 'productsubcategory', 'productcategory', 'productinventory', 'location']),
    ('person', ['address', 'person']),
    ('purchasing', ['shipmethod'])) registry (source_schema, names)
