-- with: details
SELECT * FROM details AS export (
    orderId, orderExternalId, orderDate, orderCreatedDate, orderModifiedDate, orderLineId,
    customerCode, lineNo, sku, quantity, unitPriceCents, currency, orderLineCreateDate,
    orderLineUpdateDate, orderVersionId, versionNumber, versionDate
)
QUALIFY row_number() OVER (
    PARTITION BY orderLineId ORDER BY versionNumber DESC, versionDate DESC, orderVersionId DESC
) = 1
